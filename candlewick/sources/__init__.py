"""Sources and sinks: trade CSV lines, candle files, trade CSV export."""

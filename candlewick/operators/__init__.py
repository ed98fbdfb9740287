"""DataFrame-level operators: candles, per-trade windows, rollups, checks."""

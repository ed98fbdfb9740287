"""candlewick: exchange trades to OHLC candles on Spark.

The package is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions.  It never owns a session, has no import-time side effects and never
collects trades or candles to the Spark driver.
"""

from candlewick.functions.spec import CandleSpec, SpecError
from candlewick.operators.candles import as_trades, candles, counted_trades

__all__ = ["CandleSpec", "SpecError", "as_trades", "candles", "counted_trades"]

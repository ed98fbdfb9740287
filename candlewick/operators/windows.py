"""Per-trade candle values: every counted trade with its candle's open or close.

These keep one row per counted trade (repeated rows included) and attach a
value of the trade's (symbol, bucket) group, using the same order key as the
candle aggregate, so the attached values always equal the candle's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.spec import CandleSpec
from candlewick.operators.candles import counted_trades, order_key, with_bucket

_TRADE_COLUMNS = ["symbol", "moment", "id_deal", "price_deal"]


def _bucketed(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    return with_bucket(counted_trades(trades.select(*_TRADE_COLUMNS), spec), spec.width_ms)


def _attach(trades: DataFrame, value: str, key_agg) -> DataFrame:
    """Counted trades joined to one value per candle, computed by an aggregate.

    The per-candle value comes from a partial-then-final aggregate, so a hot
    candle never gathers its trades in one task; the join back to the trades
    is by broadcast when Spark measures the candle side as small, and
    otherwise a shuffle join whose skewed keys adaptive execution splits.
    The symbol matches NULL to NULL, as NULL is a candle group of its own.
    """
    t = trades
    per_candle = (t.groupBy("symbol", "bucket").agg(key_agg.alias("_k"))
                  .select(F.col("symbol").alias("_s"), F.col("bucket").alias("_b"), F.col("_k.p").alias(value)))
    cond = t["symbol"].eqNullSafe(per_candle["_s"]) & (t["bucket"] == per_candle["_b"])
    return t.join(per_candle, cond, "inner").drop("_s", "_b")


def with_open(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    """Counted trades plus ``bucket`` and ``open``, the candle's opening price."""
    return _attach(_bucketed(trades, spec), "open", F.min(order_key()))


def with_close(trades: DataFrame, spec: CandleSpec, running: bool = False) -> DataFrame:
    """Counted trades plus ``bucket`` and the candle's close.

    With ``running=False`` the column is ``close``, the price of the last
    trade of the whole candle.  With ``running=True`` it is ``close_so_far``,
    the price of the latest trade whose order key is not after the row's own.
    The order key ends in the price itself, so that trade is the row or a peer
    with an equal key and therefore an equal price: the running close is the
    row's own price, and no window (no shuffle, no sort) is needed for it.
    """
    df = _bucketed(trades, spec)
    if running:
        return df.withColumn("close_so_far", F.col("price_deal"))
    return _attach(df, "close", F.max(order_key()))

"""Resampling of stored, already rounded candles into daily candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_rollup(stored: DataFrame) -> DataFrame:
    """One daily candle per (symbol, day) from finer candles with text moments.

    ``day`` is the first eight characters of the 17-digit moment.  Open is the
    open of the first row in the order (moment, open NULL first), close the
    close of the last row in the order (moment, close NULL first); high and
    low are the extremes.  The struct keys make min and max exact and
    deterministic, so repeated rows change nothing and one aggregate (partial
    per task, merged after one shuffle) does all the work.
    """
    day = F.substring("moment", 1, 8)
    return (
        stored.withColumn("_day", day)
        .groupBy("symbol", "_day")
        .agg(
            F.min(F.struct(F.col("moment"), F.col("open"))).alias("_first"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max(F.struct(F.col("moment"), F.col("close"))).alias("_last"),
        )
        .select(
            "symbol",
            F.concat(F.col("_day"), F.lit("000000000")).alias("moment"),
            F.col("_first.open").alias("open"), "high", "low",
            F.col("_last.close").alias("close"),
        )
    )

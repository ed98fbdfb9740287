"""Data-quality reports over trades, candles and stored candle files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.formatting import trim_symbol

TRADE_COLUMNS = ["symbol", "system", "moment", "id_deal", "price_deal", "volume", "open_pos", "direction"]


def duplicate_deal_ids(trades: DataFrame) -> DataFrame:
    """Deal ids on two or more rows: how many rows and how many distinct versions.

    Two aggregates: rows grouped by all eight columns (NULL equals NULL in a
    grouping key), then versions grouped by id.  Both have a map-side partial
    step, so even an id carried by a large share of rows reaches the final
    stage as one partial row per task.
    """
    versions = (trades.filter(F.col("id_deal").isNotNull())
                .groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("id_deal")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") >= 2))


def candle_sanity_violations(stored: DataFrame) -> DataFrame:
    """Stored candles whose prices contradict each other; rows kept as stored."""
    lo, hi = F.col("low"), F.col("high")

    def outside(c: str):
        v = F.col(c)
        return v.isNotNull() & ((v < lo) | (v > hi))

    bad = (lo > hi) | outside("open") | outside("close")
    return stored.filter(F.coalesce(bad, F.lit(False)))


def distinct_symbols(candles: DataFrame) -> DataFrame:
    """The trimmed symbols with at least one candle: one per output file."""
    s = trim_symbol("symbol").alias("symbol")
    return candles.select(s).filter(F.col("symbol").isNotNull()).distinct()


def trimmed_symbol_collisions(candles: DataFrame) -> DataFrame:
    """Output files that will hold candles of several raw spellings.

    ``n_variants`` counts the raw symbols of a trimmed symbol and
    ``n_shared_moments`` the candle moments present under two or more of them.
    The candles are computed once: of those that share a moment, the second
    spelling stands for the moment.
    """
    trimmed = trim_symbol("symbol").alias("trimmed")
    spelled = candles.filter(F.col("symbol").isNotNull()).select(trimmed, F.col("symbol").alias("raw"), "moment")
    place = F.row_number().over(Window.partitionBy("trimmed", "moment").orderBy("raw"))
    return (
        spelled.withColumn("_place", place)
        .groupBy(F.col("trimmed").alias("symbol"))
        .agg(F.count_distinct("raw").alias("n_variants"), F.count(F.when(F.col("_place") == 2, 1)).alias("n_shared_moments"))
        .filter(F.col("n_variants") >= 2)
    )


def most_traded_symbol(trades: DataFrame) -> str | None:
    """The non-NULL symbol on most rows; ties go to the smallest in binary order.

    One aggregate with a partial step per task, then a top-1; only that
    single value reaches the Spark driver.
    """
    top = (trades.filter(F.col("symbol").isNotNull()).groupBy("symbol").count()
           .orderBy(F.col("count").desc(), F.col("symbol").asc()).limit(1).collect())
    return top[0]["symbol"] if top else None


def for_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Rows whose trimmed symbol equals ``symbol`` exactly (case kept)."""
    if symbol is None:
        return df.limit(0)
    return df.filter(trim_symbol("symbol") == F.lit(symbol))


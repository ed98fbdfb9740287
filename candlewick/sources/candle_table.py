"""A stored candle table that later trades update in place.

``<store>/candles/day=<date>/`` holds the mergeable state of every candle, so
a candle touched again becomes the candle of all its trades.  An update
rewrites only the days it touches.  Their new content is first written whole
to ``<store>/pending`` and then over the table's days; if a run stops between
the two, the next one finishes the second step before it reads the table.
States merge by minimum and maximum, so an update made twice changes nothing.
One run at a time may update a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.operators.candles import finish_candles, merge_candle_aggs
from candlewick.plans.storage import path_exists, remove_own_folder

STATE = ["symbol", "moment", "first_key", "high", "low", "last_key"]


def _replace_days(spark: SparkSession, store: str, schema: StructType) -> None:
    """Put the complete pending days in place of the table's."""
    pending = spark.read.schema(schema).parquet(f"{store}/pending")
    pending.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/candles")


def upsert_states(states: DataFrame, store: str) -> None:
    """Merge candle states (as ``candle_states`` gives them) into the table under ``store``.

    No states change nothing.  The dates touched reach the Spark driver, one
    value per calendar day.
    """
    spark = states.sparkSession
    fresh = states.select(*STATE, F.to_date("moment").alias("day"))
    schema = fresh.schema
    if path_exists(spark, f"{store}/pending/_SUCCESS"):
        _replace_days(spark, store, schema)
    fresh = fresh.checkpoint()
    days = [r["day"] for r in fresh.select("day").distinct().collect()]
    if not days:
        return
    if path_exists(spark, f"{store}/candles"):
        stored = spark.read.schema(schema).parquet(f"{store}/candles").where(F.col("day").isin(days))
        fresh = fresh.unionByName(stored)
    merged = fresh.groupBy("day", "symbol", "moment").agg(*merge_candle_aggs())
    merged.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{store}/pending")
    _replace_days(spark, store, schema)
    # Without its mark a half-removed folder is never taken for a complete one.
    remove_own_folder(spark, f"{store}/pending/_SUCCESS")
    remove_own_folder(spark, f"{store}/pending")


def read_candles(spark: SparkSession, store: str) -> DataFrame:
    """The current candles: symbol, moment, open, high, low and close."""
    return finish_candles(spark.read.parquet(f"{store}/candles"), ["symbol", "moment"])

"""Incremental candles: merge newly landed trade files into a stored candle table.

``<store>/files`` records which files each run consumed, after the candle
table holds their trades.  A run that stops before that is simply run again:
its files count as new, and merging the same trades twice changes no candle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.spec import CandleSpec
from candlewick.operators.candles import as_trades, candle_states
from candlewick.plans.storage import path_exists
from candlewick.sources.candle_table import upsert_states
from candlewick.sources.trade_lines import ingest_trades


def consumed_files(spark: SparkSession, store: str) -> DataFrame:
    """``(run, file_name)`` of every finished run."""
    schema = "run string, file_name string"
    if not path_exists(spark, f"{store}/files"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/files")


def merge_lines(lines: DataFrame, store: str, spec: CandleSpec) -> None:
    """Merge the candles of trade lines into the table, without recording their files."""
    upsert_states(candle_states(as_trades(ingest_trades(lines)), spec), store)


def update_candles(lines: DataFrame, store: str, run: str, spec: CandleSpec) -> bool:
    """Merge the files of ``lines`` that no finished run has consumed, and record them under ``run``.

    Returns False when there are none; nothing is written then.  Further files
    may come under the name of a finished run.  ``lines`` has file_name,
    line_no and line, and is read from files that stay as they are during the run.
    """
    spark = lines.sparkSession
    known = consumed_files(spark, store).select("file_name")
    files = lines.select("file_name").distinct().join(known, "file_name", "left_anti")
    if files.isEmpty():
        return False
    merge_lines(lines.join(files, "file_name", "left_semi"), store, spec)
    files.select(F.lit(run).alias("run"), "file_name").write.mode("append").parquet(f"{store}/files")
    return True

"""Candle files: one headerless CSV per trimmed symbol, and reading them back.

Layout: ``<out_dir>/symbol=<trimmed symbol>/part-*.txt``, one file per
symbol, written by a single job.  Spark escapes characters that cannot appear
in a path (``a/b`` becomes ``a%2Fb``), and readers can prune by symbol.

Overwrite modes:

* ``clean=True``: the output folder is emptied before any candle is written,
  so only this run's files remain (static overwrite).
* ``clean=False``: the files of the symbols in this run are replaced whole and
  all other symbol files are kept (dynamic partition overwrite, committed
  atomically per symbol after the job succeeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.formatting import csv_field, format_moment, round_price, trim_symbol

KEY = "symbol"
PRICES = ["open", "high", "low", "close"]


def format_candles(candles: DataFrame) -> DataFrame:
    """Candles as written: trimmed symbol, 17-digit moment, prices to one decimal.

    Trimming follows grouping, so ``' A'`` and ``'A'`` stay two rows.
    """
    return candles.select(
        trim_symbol("symbol").alias("symbol"),
        format_moment("moment").alias("moment"),
        *[round_price(p).alias(p) for p in PRICES],
    )


def candle_line(df: DataFrame) -> DataFrame:
    """Add ``line``, the CSV text of a formatted candle; NULL prices are empty."""
    cols = [F.col("symbol"), F.col("moment")] + [csv_field(F.col(p)) for p in PRICES]
    return df.withColumn("line", F.concat_ws(",", *cols))


def write_candle_files(formatted: DataFrame, out_dir: str, sort: bool = False, clean: bool = False) -> None:
    """Write formatted candles, one headerless file per symbol.

    Candles with a NULL symbol are never written.  With ``sort`` each file
    lists its candles by moment (the 17-digit text is chronological); the
    order is set within the single task writing each symbol and survives the
    partitioned write.  Only candles, never trades, reach this shuffle.
    """
    lines = candle_line(formatted.filter(F.col("symbol").isNotNull()))
    out = lines.select(F.col("symbol").alias(KEY), "moment", "line").repartition(KEY)
    if sort:
        out = out.sortWithinPartitions(KEY, "moment")
    (out.select(KEY, "line")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if clean else "dynamic")
     .option("maxRecordsPerFile", 0)
     .partitionBy(KEY)
     .text(out_dir))


def read_candle_lines(spark, out_dir: str) -> DataFrame:
    """Lines of every candle file in ``out_dir`` with their file's symbol."""
    return (spark.read.schema(f"value string, {KEY} string").option("lineSep", "\n").text(out_dir)
            .select(F.col(KEY).alias("file_symbol"), F.col("value").alias("line")))


def parse_written_line(line: str = "line") -> list:
    """Columns of a line this module wrote, read exactly (spaces kept).

    The last five fields are the moment and the prices; everything before
    them is the symbol, so a symbol holding a comma is still read back whole.
    """
    parts = F.split(F.col(line), ",", -1)
    n = F.size(parts)

    def tail(k: int):
        return F.get(parts, n - k)

    symbol = F.array_join(F.slice(parts, F.lit(1), n - 5), ",")
    return [symbol.alias("symbol"), tail(5).alias("moment")] + [
        F.when(tail(4 - i) != "", tail(4 - i)).cast("decimal(13,1)").alias(p) for i, p in enumerate(PRICES)
    ]


def read_candle_files(spark, out_dir: str) -> DataFrame:
    """Typed candles from the files in ``out_dir``, one row per line."""
    return read_candle_lines(spark, out_dir).select(*parse_written_line())

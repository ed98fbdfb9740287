"""Candle files read back as lines: parsing and reconciliation.

A candle file is headerless ``SYMBOL,MOMENT,OPEN,HIGH,LOW,CLOSE`` text.  The
comparisons here ignore white space inside lines, as a ``diff -w`` of golden
files would, but are computed as distributed aggregates over all runs and
files at once instead of one file at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import empty_to_null, parse_rounded_price, remove_white_space

PRICES = ["open", "high", "low", "close"]

#: Line numbers in a block that one task ranks.
BLOCK_LINES = 100_000


def normalised(lines: DataFrame) -> DataFrame:
    """Add ``norm``, the line without spaces, tabs or carriage returns."""
    return lines.withColumn("norm", remove_white_space(F.col("line")))


def parse_candle_lines(lines: DataFrame) -> DataFrame:
    """Typed candle rows from non-blank lines; missing or empty fields are NULL."""
    parts = F.split(F.col("norm"), ",", -1)
    keys = [c for c in lines.columns if c != "line"]
    return (
        normalised(lines).filter(F.col("norm") != "")
        .select(
            *keys,
            empty_to_null(F.get(parts, 0)).alias("symbol"),
            empty_to_null(F.get(parts, 1)).alias("moment"),
            *[parse_rounded_price(empty_to_null(F.get(parts, i + 2))).alias(p) for i, p in enumerate(PRICES)],
        )
    )


def candle_diff(lines: DataFrame, expected: str = "expected", actual: str = "actual") -> DataFrame:
    """Per run and (symbol, moment), candles ``missing``, ``extra`` or ``changed``.

    Compares the multiset of normalised lines of each key in the two sets.
    Two aggregates, each with a partial map-side step: per distinct line, how
    often it occurs in each set; then per key, whether any line's counts
    differ.  A hot key never gathers its raw rows in one task.
    """
    parts = F.split(F.col("norm"), ",", -1)
    n = normalised(lines).filter(F.col("norm") != "")
    per_line = (
        n.select(
            "run_id", F.get(parts, 0).alias("symbol"), F.get(parts, 1).alias("moment"), "norm",
            (F.col("set_name") == expected).cast("int").alias("_e"),
            (F.col("set_name") == actual).cast("int").alias("_a"),
        )
        .groupBy("run_id", "symbol", "moment", "norm")
        .agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    )
    per_key = per_line.groupBy("run_id", "symbol", "moment").agg(
        F.sum("_e").alias("_ne"), F.sum("_a").alias("_na"),
        F.max((F.col("_e") != F.col("_a")).cast("int")).alias("_differs"),
    )
    status = (F.when(F.col("_na") == 0, "missing").when(F.col("_ne") == 0, "extra").otherwise("changed"))
    return (per_key.filter(F.col("_differs") == 1)
            .select("run_id", "symbol", "moment", status.alias("status")))


def golden_file_check(lines: DataFrame, expected: str = "expected", actual: str = "actual") -> DataFrame:
    """Per run and file name: ``same``, ``differ``, ``missing`` or ``extra``.

    Lines are compared by position in line_no order after removing white
    space; a blank line is still a line, and lines with one number are ordered
    by their text.  A file is ranked in blocks of line numbers, each starting
    after the lines counted before it, and compared by two aggregates with
    map-side partial steps, per position and then per file.  So no task
    gathers a large file, whatever gaps its numbers have.
    """
    number = F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(-1))
    block = F.struct("run_id", "set_name", "file_name", number.alias("number"))  # unlike plain columns, equal where fields are NULL
    n = lines.filter(F.col("set_name").isin(expected, actual)).withColumn("_block", block)
    before = Window.partitionBy("_block.run_id", "_block.set_name", "_block.file_name").orderBy("_block.number").rowsBetween(Window.unboundedPreceding, -1)
    starts = n.groupBy("_block").count().select("_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_block").orderBy("line_no", "norm"))
    placed = normalised(n).withColumn("_rank", rank).join(starts, "_block").withColumn("_pos", F.col("_start") + F.col("_rank"))
    is_e = F.col("set_name") == expected
    per_pos = (
        placed.groupBy("run_id", "file_name", "_pos")
        .agg(
            F.max(F.when(is_e, F.col("norm"))).alias("_e"),
            F.max(F.when(~is_e, F.col("norm"))).alias("_a"),
        )
    )
    per_file = per_pos.groupBy("run_id", "file_name").agg(
        F.count("_e").alias("_ne"), F.count("_a").alias("_na"),
        F.sum(F.when(F.col("_e").isNull() | F.col("_a").isNull() | (F.col("_e") != F.col("_a")), 1)
              .otherwise(0)).alias("_bad"),
    )
    verdict = (F.when(F.col("_na") == 0, "missing").when(F.col("_ne") == 0, "extra")
               .when(F.col("_bad") == 0, "same").otherwise("differ"))
    return per_file.select("run_id", "file_name", verdict.alias("verdict"))


def golden_run_verdict(lines: DataFrame, expected: str = "expected", actual: str = "actual") -> DataFrame:
    """Per run: files compared, files the same, and pass only if all are."""
    files = golden_file_check(lines, expected, actual)
    runs = lines.select("run_id").distinct()
    per_run = files.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("verdict") == "same", 1)).alias("n_same"),
    )
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("n_files", F.lit(0)).alias("n_files"),
                    F.coalesce("n_same", F.lit(0)).alias("n_same"))
            .withColumn("passed", (F.col("n_files") > 0) & (F.col("n_same") == F.col("n_files"))))

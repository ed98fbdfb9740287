"""Trade CSV ingest: raw text lines to the typed trade table, with a quarantine.

Delivered files are comma separated without quoting, one header line per file,
eight fields bound by position: SYMBOL, SYSTEM, MOMENT, ID_DEAL, PRICE_DEAL,
VOLUME, OPEN_POS, DIRECTION.  The ingest works on a *lines table*
``(file_name, line_no, line)``, which is what a landing zone delivers and what
``read_text_lines`` builds from raw files, so every row keeps its position in
its file for audits, quarantine keys and exactly-once loads.

Every parse is a built-in expression; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import (
    empty_to_null, parse_int, parse_long, parse_moment, parse_price, strip_final_cr,
)

TRADE_FIELDS = ["symbol", "system", "moment", "id_deal", "price_deal", "volume", "open_pos", "direction"]
TRADE_SCHEMA = ("symbol string, system string, moment timestamp_ntz, id_deal bigint, "
                "price_deal decimal(15,4), volume int, open_pos int, direction string")
INGESTED_SCHEMA = "file_name string, line_no int, " + TRADE_SCHEMA


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with one final CR removed; empty lines dropped.

    Adds ``text`` (the cleaned line) and ``fields`` (the split at every comma).
    """
    return _with_fields(lines.filter(F.col("line_no") > 1))


def _with_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("text", strip_final_cr(F.col("line")))
        .filter(F.col("text") != "")
        .withColumn("fields", F.split(F.col("text"), ",", -1))
    )


def _field(i: int) -> Column:
    return empty_to_null(F.get(F.col("fields"), i))


def typed_fields() -> list[Column]:
    """The eight typed trade columns from the ``fields`` array."""
    return [
        _field(0).alias("symbol"),
        _field(1).alias("system"),
        parse_moment(_field(2)).alias("moment"),
        parse_long(_field(3)).alias("id_deal"),
        parse_price(_field(4)).alias("price_deal"),
        parse_int(_field(5)).alias("volume"),
        parse_int(_field(6)).alias("open_pos"),
        _field(7).alias("direction"),
    ]


def quarantine_reason() -> Column:
    """The first failing rule of a parsed line, NULL for a usable trade."""
    return (
        F.when(F.size("fields") != 8, F.lit("fields"))
        .when(F.col("symbol").isNull(), F.lit("symbol"))
        .when(F.col("moment").isNull(), F.lit("moment"))
        .when(F.col("id_deal").isNull(), F.lit("id_deal"))
        .when(F.col("price_deal").isNull(), F.lit("price"))
    )


def parse_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Every data line as a typed row plus ``line``, ``reason`` and the columns named in ``more``.

    ``reason`` is NULL for a usable trade; the typed columns are filled for
    every line, usable or not.
    """
    return (
        data_lines(lines)
        .select("file_name", "line_no", *more, "line", "fields", *typed_fields())
        .withColumn("reason", quarantine_reason())
        .drop("fields")
    )


def ingest_trades(lines: DataFrame) -> DataFrame:
    """The typed trade table: one row per data line, keyed (file_name, line_no).

    Repeated lines and resent files all yield rows; unparseable fields are NULL.
    """
    return parse_lines(lines).select("file_name", "line_no", *TRADE_FIELDS)


def read_trades(spark, path: str) -> DataFrame:
    """The typed trades of the trade CSV files under ``path``, read in one pass.

    The first line of each file is its header.  Spark's CSV reader skips it
    wherever files are split; with the line end as separator it leaves every
    other line whole, so fields follow the same rules as in ``ingest_trades``.
    Use that and ``read_text_lines`` where rows must keep their file and line.
    """
    reader = spark.read.schema("line string").option("recursiveFileLookup", "true")
    lines = reader.option("header", "true").option("lineSep", "\n").option("sep", "\n").option("quote", "").option("escape", "").csv(path)
    return _with_fields(lines).select(*typed_fields())


def materialize(trades: DataFrame, path: str) -> DataFrame:
    """Write a trade table to ``path`` (Parquet) and return it read back.

    Used between parsing and candles: the written table cuts the lineage to
    the raw text, can be reused, and lets later filters reach a columnar
    scan rather than being re-evaluated over the text.
    """
    trades.write.mode("overwrite").parquet(path)
    return trades.sparkSession.read.parquet(path)


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot make a usable trade, with the first reason."""
    return (parse_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def file_date(file_name: Column | str) -> Column:
    """The date of the first 8-digit run after ``trades_`` in a file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, r"trades_.*?([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def late_trades(trades: DataFrame) -> DataFrame:
    """Ingested trades whose day is before the date in their file's name."""
    return (
        trades.filter(F.col("moment").isNotNull())
        .select("file_name", "line_no", F.to_date("moment").alias("trade_date"),
                file_date("file_name").alias("file_date"))
        .filter(F.col("trade_date") < F.col("file_date"))
        .withColumn("days_late", F.datediff("file_date", "trade_date"))
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: arrival, line counts, kept, set aside, late, time span.

    One pass over the lines and one aggregate per file name; the header and
    empty lines count as lines but not as trades.
    """
    parsed = (
        lines.withColumn("text", strip_final_cr(F.col("line")))
        .withColumn("is_trade", (F.col("line_no") > 1) & (F.col("text") != ""))
        .withColumn("fields", F.split(F.col("text"), ",", -1))
        .select("file_name", "landed_at", "line_no", "is_trade", "fields", *typed_fields())
        .withColumn("reason", F.when(F.col("is_trade"), quarantine_reason()))
        .withColumn("late", F.col("is_trade") & (F.to_date("moment") < file_date("file_name")))
    )
    m = F.when(F.col("is_trade"), F.col("moment"))
    return parsed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("is_trade"), 1)).alias("n_trades"),
        F.count(F.col("reason")).alias("n_quarantined"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.min(m).alias("first_moment"),
        F.max(m).alias("last_moment"),
    )


def scan_text(spark, path: str, streaming: bool = False,
              max_files_per_trigger: int = 1000) -> DataFrame:
    """Lines of the text files under ``path`` with their file and split.

    Lines are split at ``\\n`` only, so a carriage return stays in the text
    for the ingest rules to remove.  Sub-folders are searched.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if streaming:
        # Files count however old they are: deliveries can arrive late and keep their time.
        reader = reader.option("maxFileAge", "36500d").option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(path)
    return raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("value").alias("line"),
    )


def number_lines(spark, scanned: DataFrame, root: str, landed_at: bool = False) -> DataFrame:
    """A lines table ``(file_name, line_no, line)`` from a batch ``scan_text``.

    No file passes through one task whole: Spark splits files as usual.  The
    lines are read once and stored with their split and their order in it, in
    the checkpoint folder, because a second scan may be split differently when
    executors come or go.  A line's number is the count of lines in the file's
    earlier splits plus its place in its own.  ``file_name`` is the path
    relative to ``root``.
    """
    raw = scanned.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    blocks = raw.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Compare URI paths only: the scheme may be written file:/ or file:///.
    uri_path = F.regexp_extract(F.col("_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$", 2)
    rel = F.url_decode(F.substring(uri_path, len(_root_uri_path(spark, root)) + 2, 1 << 30))
    return raw.join(blocks.select("_path", "_block", "_first", "_offset"), ["_path", "_block"]).select(
        rel.alias("file_name"),
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
        *([F.col("_mtime").cast("timestamp_ntz").alias("landed_at")] if landed_at else []),
    )


def read_text_lines(spark, path: str, landed_at: bool = False) -> DataFrame:
    """Raw text files under ``path`` as a lines table ``(file_name, line_no, line)``."""
    return number_lines(spark, scan_text(spark, path), path, landed_at)


def _root_uri_path(spark, path: str) -> str:
    """The URI path of a directory as Spark reports file paths, no trailing slash."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getRawPath().rstrip("/")

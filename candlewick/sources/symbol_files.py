"""Candle files named after their symbol: ``<out_dir>/<symbol>.csv``, and comparing folders of them.

Characters that paths can't hold are written as % and two hexadecimal digits,
so different symbols never share a file.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.parsing import remove_white_space
from candlewick.plans.storage import new_folder, remove_own_folder
from candlewick.sources.sinks import candle_line

ESCAPED = r"""["#%'*/:=?\\\[\]^{\x00-\x1F\x7F]"""


def file_name(symbol: Column | str) -> Column:
    """The name of a symbol's candle file; NULL for NULL."""
    chars = F.regexp_extract_all(symbol, F.lit("(?s)."), F.lit(0))
    safe = F.transform(chars, lambda c: F.when(c.rlike(ESCAPED), F.concat(F.lit("%"), F.hex(c))).otherwise(c))
    return F.concat(F.array_join(safe, ""), F.lit(".csv"))


def _files(spark: SparkSession, folder: str):
    """The Hadoop file system of a folder, and the paths in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, [s.getPath() for s in fs.listStatus(path)]


def write_symbol_files(formatted: DataFrame, out_dir: str, sort: bool = False) -> None:
    """Write formatted candles to one headerless file per symbol, directly in ``out_dir``.

    Candles without a symbol are never written.  Files of these symbols are
    replaced whole, each in one step, and all others stay.  ``sort`` orders
    each file by moment.  Spark writes everything to a hidden folder inside
    ``out_dir`` first, so a failed job changes no file.
    """
    spark = formatted.sparkSession
    staging = f"{out_dir.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    lines = candle_line(formatted.where("symbol is not null")).withColumn("file_name", file_name("symbol")).repartition("file_name")
    if sort:
        lines = lines.sortWithinPartitions("file_name", "moment")
    lines.select("file_name", "line").write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(staging)

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    kind = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(kind, 1)
    replace[0] = kind.OVERWRITE
    target = hadoop.Path(out_dir)
    fs, folders = _files(spark, staging)
    present = {p.getName() for p in _files(spark, out_dir)[1]}
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    for folder in folders:
        if folder.getName().startswith("file_name="):
            part, *more = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
            if more:
                raise OSError(f"{folder.toString()} has several parts; no file was replaced by only some of them")
            name = unquote(folder.getName().removeprefix("file_name="))
            place = hadoop.Path(target, f"./{name}")
            if name in present:
                context.rename(fs.makeQualified(part), fs.makeQualified(place), replace)
            elif not fs.rename(part, place):
                raise OSError(f"could not write {place.toString()}")
    remove_own_folder(spark, staging)


def read_symbol_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line)`` of every candle file in a folder.

    Spark's readers skip names that begin with a dot or an underscore, so the
    files of such symbols are read from copies under the checkpoint folder.
    """
    def read(path: str) -> DataFrame:
        found = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(path)
        encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        return found.select(F.url_decode(encoded).alias("file_name"), F.col("value").alias("line"))

    fs, paths = _files(spark, folder)
    hidden = [p for p in paths if p.getName().endswith(".csv") and p.getName()[0] in "._"]
    if not hidden:
        return read(folder)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    copies = jvm.org.apache.hadoop.fs.Path(new_folder(spark, "hidden-names"))
    there = copies.getFileSystem(conf)
    there.mkdirs(copies)
    for path in hidden:
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, path, there, jvm.org.apache.hadoop.fs.Path(copies, f"./-{path.getName()}"), False, conf)
    return read(folder).union(read(copies.toString()).withColumn("file_name", F.expr("substring(file_name, 2)")))


def compare_files(golden: DataFrame, actual: DataFrame) -> DataFrame:
    """Per file: ``same``, ``differ``, ``missing`` or ``extra``, and its number of lines in both folders.

    Takes two results of ``read_symbol_files``.  Lines are compared without
    white space, as often as they occur and in any order.
    """
    def counted(lines: DataFrame, g: int) -> DataFrame:
        return lines.select("file_name", remove_white_space(F.col("line")).alias("line"), F.lit(g).alias("g"), F.lit(1 - g).alias("a"))

    per_line = counted(golden, 1).union(counted(actual, 0)).groupBy("file_name", "line").agg(F.sum("g").alias("g"), F.sum("a").alias("a"))
    per_file = per_line.groupBy("file_name").agg(F.sum("g").alias("n_golden"), F.sum("a").alias("n_actual"), F.every(F.col("g") == F.col("a")).alias("same"))
    verdict = F.when(F.col("n_actual") == 0, "missing").when(F.col("n_golden") == 0, "extra").when(F.col("same"), "same").otherwise("differ")
    return per_file.select("file_name", verdict.alias("verdict"), "n_golden", "n_actual")

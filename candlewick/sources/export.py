"""Trade table to trade CSV in the delivered input format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.formatting import TRADE_CSV_HEADER, csv_field, format_moment, format_price4

HEADER_NAMES = TRADE_CSV_HEADER.split(",")


def trade_csv_fields(trades: DataFrame) -> DataFrame:
    """The eight columns as CSV text, named as in the header; NULL is empty."""
    values = [
        F.col("symbol"), F.col("system"), format_moment("moment"), F.col("id_deal"),
        format_price4("price_deal"), F.col("volume"), F.col("open_pos"), F.col("direction"),
    ]
    return trades.select(*[csv_field(v).alias(n) for v, n in zip(values, HEADER_NAMES)])


def trade_csv_lines(trades: DataFrame) -> DataFrame:
    """One ``line`` per trade row: the eight fields joined by commas, unquoted."""
    f = trade_csv_fields(trades)
    return f.select(F.concat_ws(",", *[F.col(f"`{n}`") for n in HEADER_NAMES]).alias("line"))


def write_trade_csv(trades: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write trade CSV files, each starting with the trade header line.

    A finished line is one field named as the header.  The separator and the
    comment character are U+0001, which trades do not hold, so no comma or
    leading ``#`` makes the writer quote it.
    """
    (trade_csv_lines(trades).withColumnRenamed("line", TRADE_CSV_HEADER).write.mode(mode)
     .option("header", True).option("sep", "\u0001").option("quote", "").option("escape", "")
     .option("comment", "\u0001").option("lineSep", "\n").option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))

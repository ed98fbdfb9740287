"""Trades of a symbol as one sequence, however many tasks it spans.

A busy symbol can hold a large share of all trades, so no step may gather a
symbol in one task.  Rows are dealt by range of (symbol, order) into parts of
even size, each symbol's sequence running on from part to part.  What a part
needs from the earlier ones, a sum or the last value, is worked out from one
row per symbol and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.formatting import trim_symbol

PRICE = "decimal(15,4)"


def in_parts(rows: DataFrame, *order: str) -> DataFrame:
    """Rows dealt by range of their order, with ``part`` rising in that order; stored, so that parts stay as they are."""
    return rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()


def _with_earlier(rows: DataFrame, key: str, of_part: Column, of_earlier) -> DataFrame:
    """Add ``earlier``: what ``of_earlier`` makes of a key's values of ``of_part`` in all parts before a row's own."""
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "part").agg(of_part.alias("value")).select(key, "part", of_earlier(F.col("value")).over(before).alias("earlier"))
    return rows.join(parts, [key, "part"])


def volume_bars(trades: DataFrame, size: int) -> DataFrame:
    """Bars that end whenever a symbol's traded volume reaches another multiple of ``size``.

    Symbols are trimmed.  Trades are ordered by moment, then id_deal, and each
    belongs whole to the bar in which it begins, so a large trade can leave
    numbers without a bar.  Trades without a symbol, moment or positive volume
    are left out.
    """
    counted = trades.select(trim_symbol("symbol").alias("symbol"), "moment", "id_deal", "price_deal", F.col("volume").cast("long").alias("volume"))
    counted = counted.where("symbol is not null and moment is not null and volume > 0")
    parts = _with_earlier(in_parts(counted, "symbol", "moment", "id_deal"), "symbol", F.sum("volume"), F.sum)
    within = Window.partitionBy("symbol", "part").orderBy("moment", "id_deal").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.coalesce("earlier", F.lit(0)) + F.coalesce(F.sum("volume").over(within), F.lit(0))
    place = F.struct("moment", "id_deal", "price_deal")
    bars = parts.withColumn("bar_no", F.floor(begun / size).cast("long")).groupBy("symbol", "bar_no").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.max("price_deal").alias("high"), F.min("price_deal").alias("low"),
        F.count("*").alias("n_deals"), F.sum("volume").alias("volume"),
    )
    return bars.select("symbol", "bar_no", F.col("first.moment").alias("first_moment"), F.col("last.moment").alias("last_moment"),
                       F.col("first.price_deal").alias("open"), "high", "low", F.col("last.price_deal").alias("close"), "n_deals", "volume")


def trade_bursts(trades: DataFrame, silence: int) -> DataFrame:
    """Bursts of trading: runs of a symbol's trades with at most ``silence`` seconds between one and the next.

    Symbols are trimmed.  Trades without a symbol or moment are left out.
    Volume is NULL if no trade of a burst has any.
    """
    counted = trades.select(trim_symbol("symbol").alias("symbol"), "moment", "price_deal", F.col("volume").cast("long").alias("volume"))
    parts = _with_earlier(in_parts(counted.where("symbol is not null and moment is not null"), "symbol", "moment"), "symbol", F.max("moment"), F.max)
    within = Window.partitionBy("symbol", "part").orderBy("moment")
    before = F.coalesce(F.lag("moment").over(within), "earlier")
    begins = before.isNull() | (F.col("moment") > before + F.make_dt_interval(secs=F.lit(silence)))
    begun = F.max("begins").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # A part holds at most one piece of a burst that began in an earlier part; its start is not known yet.
    pieces = parts.withColumn("begins", F.when(begins, F.col("moment"))).withColumn("begun", begun).groupBy("symbol", "part", "begun").agg(
        F.max("moment").alias("last_moment"), F.max("price_deal").alias("high"), F.min("price_deal").alias("low"), F.count("*").alias("n_deals"), F.sum("volume").alias("volume")
    )
    whole = _with_earlier(pieces, "symbol", F.max("begun"), F.max).groupBy("symbol", F.coalesce("begun", "earlier").alias("first_moment"))
    return whole.agg(F.max("last_moment").alias("last_moment"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n_deals").alias("n_deals"), F.sum("volume").alias("volume"))


def with_last_price(deals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each deal with the moment and price of the latest trade of ``quotes`` strictly before it.

    Symbols match once trimmed.  Of several trades at that moment the one with
    the greatest id_deal counts, however old it is.  Every row of deals stays,
    repeated ones too; the added columns are NULL where there is no such trade
    or the deal lacks a symbol or moment.
    """
    row = F.struct("symbol", "moment", "id_deal", "price_deal")
    quote = F.struct(F.col("moment").alias("moment"), F.col("id_deal").alias("id_deal"), F.col("price_deal").alias("price"))
    # At one moment deals come before quotes, which therefore are later for them.
    asked = deals.select(trim_symbol("symbol").alias("key"), F.col("moment").alias("at"), F.lit(0).alias("kind"), F.col("id_deal").alias("id"), row.alias("deal"), F.lit(None).alias("quote"))
    given = quotes.select(trim_symbol("symbol").alias("key"), F.col("moment").alias("at"), F.lit(1).alias("kind"), F.col("id_deal").alias("id"), F.lit(None).alias("deal"), quote.alias("quote"))
    known = "key is not null and at is not null"
    latest = lambda c: F.last(c, ignorenulls=True)
    order = ["key", "at", "kind", "id"]
    parts = _with_earlier(in_parts(asked.union(given).where(known), *order), "key", F.max("quote"), latest)
    within = Window.partitionBy("key", "part").orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    found = parts.withColumn("quote", F.coalesce(latest(F.col("quote")).over(within), "earlier")).where("deal is not null")
    rest = asked.where(f"not ({known})").select("deal", F.lit(None).cast(found.schema["quote"].dataType).alias("quote"))
    difference = (F.col("deal.price_deal") - F.col("quote.price")).cast("decimal(16,4)")
    return found.select("deal", "quote").union(rest).select("deal.*", F.col("quote.moment").alias("file_moment"), F.col("quote.price").alias("file_price"), difference.alias("difference"))

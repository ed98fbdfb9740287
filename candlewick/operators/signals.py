"""Turning points and trading signals in the candles of each symbol.

A symbol has at most one candle per bucket of a session, so its candles fit
one task however much it trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _by_moment() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("moment")


def price_patterns(candles: DataFrame, least: int = 4) -> DataFrame:
    """Tops and bottoms: candles that end a run of at least ``least`` rising closes and start as long a falling one, or the reverse.

    Every close of a run is above (or below) the one before it; equal closes end
    a run.  The candles of a symbol follow each other across gaps and days.
    Candles without a symbol or close are left out.
    """
    by_moment = _by_moment()
    known = candles.where("symbol is not null and close is not null").select("symbol", "moment", "close")
    before = F.lag(F.struct("moment", "close")).over(by_moment)
    steps = known.withColumn("before", before).where("before is not null").withColumn("way", F.signum(F.col("close") - F.col("before.close")).cast("int"))
    turned = (F.col("way") != F.lag("way", 1, 0).over(by_moment)).cast("int")
    runs = (steps.withColumn("turned", turned).withColumn("run", F.sum("turned").over(by_moment.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("symbol", "run").agg(F.first("way").alias("way"), F.count("*").alias("steps"), F.min(F.struct("moment", "before"))["before"].alias("start"), F.max(F.struct("moment", "close")).alias("end")))
    following = F.lead(F.struct("way", "steps", "end")).over(Window.partitionBy("symbol").orderBy("run"))
    turns = runs.withColumn("next", following).where((F.col("way") * F.col("next.way") == -1) & (F.least("steps", "next.steps") >= least - 1))
    return turns.select("symbol", F.col("end.moment").alias("moment"), F.when(F.col("way") > 0, "top").otherwise("bottom").alias("kind"), F.col("end.close").alias("close"),
                        F.col("start.moment").alias("start_moment"), F.col("start.close").alias("start_close"),
                        F.col("next.end.moment").alias("end_moment"), F.col("next.end.close").alias("end_close"))


def breakout_holdings(candles: DataFrame, span: int = 20) -> DataFrame:
    """What a breakout rule would have bought and sold, one row per purchase.

    A close above the highest high of the ``span`` candles before it signals to
    buy, one below their lowest low to sell.  One unit at a time is bought or
    sold at the next candle's open.  Exit and gain are NULL while a unit is held.
    Candles without a symbol, open or close are left out.
    """
    by_moment = _by_moment()
    known = candles.where("symbol is not null and open is not null and close is not null")
    earlier = by_moment.rowsBetween(-span, -1)
    ranges = known.select(
        "symbol", "moment", "close", F.count("*").over(earlier).alias("seen"), F.max("high").over(earlier).alias("top"), F.min("low").over(earlier).alias("bottom"),
        F.lead(F.struct("moment", "open")).over(by_moment).alias("next"),
    )
    buys = F.when(F.col("close") > F.col("top"), True).when(F.col("close") < F.col("bottom"), False)
    signals = ranges.where((F.col("seen") == span) & F.col("next").isNotNull()).withColumn("buys", buys).where("buys is not null")
    # A signal acts only if the one before it was of the other kind; a sequence starts with a purchase.
    acting = signals.withColumn("before", F.lag("buys", 1, False).over(by_moment)).where("buys != before")
    held = acting.withColumn("exit", F.lead("next").over(by_moment)).where("buys")
    gain = (F.col("exit.open") - F.col("next.open")).cast("decimal(16,4)")
    return held.select("symbol", F.col("next.moment").alias("entry_moment"), F.col("next.open").alias("entry_price"),
                       F.col("exit.moment").alias("exit_moment"), F.col("exit.open").alias("exit_price"), gain.alias("gain"))

"""How widely prices move: over the time before each trade, and within candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.formatting import trim_symbol
from candlewick.functions.spec import CandleSpec
from candlewick.functions.timeops import candle_start, wall_clock_millis
from candlewick.operators.candles import counted_trades


def with_price_range(trades: DataFrame, minutes: int) -> DataFrame:
    """Each trade with the highest and lowest price of its symbol from ``minutes`` earlier up to its own moment.

    Symbols are trimmed.  Trades without a symbol or moment are left out;
    repeated ones stay.  high and low are NULL where no trade has a price.

    Time is cut into blocks as long as the span, so a span covers the end of one
    block and the beginning of the next.  Extremes of both come from running
    ones, forwards in a trade's own block and backwards in the block before,
    which takes one step a row however many trades a span holds.  Only one row
    per symbol and moment enters a block, so a busy symbol cannot overfill it.
    """
    width = minutes * 60_000
    known = trades.select(trim_symbol("symbol").alias("symbol"), "moment", "id_deal", "price_deal").where("symbol is not null and moment is not null")
    moments = known.groupBy("symbol", "moment").agg(F.max("price_deal").alias("top"), F.min("price_deal").alias("bottom"))
    block = F.floor(wall_clock_millis("moment") / width)
    # In the next block a moment stands where the last span that reaches back to it ends.
    own = F.struct(block.alias("block"), F.col("moment").alias("at"), F.lit(1).alias("own"))
    leaving = F.struct((block + 1).alias("block"), (F.col("moment") + F.make_dt_interval(mins=F.lit(minutes))).alias("at"), F.lit(0).alias("own"))
    placed = moments.select("symbol", "moment", "top", "bottom", F.inline(F.array(own, leaving)))
    blocks = Window.partitionBy("symbol", "block")
    so_far = blocks.orderBy("at", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still = blocks.orderBy(F.desc("at"), "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, before = (lambda c: F.when(F.col("own") == 1, F.col(c))), (lambda c: F.when(F.col("own") == 0, F.col(c)))
    ranges = placed.select(
        "symbol", "moment", "own",
        F.greatest(F.max(here("top")).over(so_far), F.max(before("top")).over(still)).alias("high"),
        F.least(F.min(here("bottom")).over(so_far), F.min(before("bottom")).over(still)).alias("low"),
    )
    return known.join(ranges.where("own = 1").drop("own"), ["symbol", "moment"])


def candle_quartiles(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    """Candles with the quartiles of their trades' prices, interpolated, and the number of trades with a price.

    Every row counts, so trades should be free of repeats.  Trades without a
    price are left out.  Tasks exchange counts of distinct prices, not trades.
    """
    priced = counted_trades(trades, spec).where("price_deal is not null")
    found = priced.groupBy("symbol", candle_start("moment", spec.width_ms).alias("start")).agg(
        F.percentile("price_deal", [0.25, 0.5, 0.75]).alias("q"), F.count("*").alias("n_deals")
    )
    return found.select("symbol", F.col("start").alias("moment"), *(F.col("q")[i].alias(name) for i, name in enumerate(("lower", "median", "upper"))), "n_deals")

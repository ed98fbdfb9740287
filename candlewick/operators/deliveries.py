"""What repeated and late deliveries of trades do to the trade history and to candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.formatting import trim_symbol
from candlewick.functions.spec import CandleSpec
from candlewick.operators.candles import counted_trades, order_key, partial_candle_aggs, with_bucket

PRICES = ["open", "high", "low", "close"]


def trade_history(delivered: DataFrame) -> DataFrame:
    """One row per id_deal, taken whole from its latest delivery, and how many rows had that id.

    The latest delivery has the greatest (landed_at, file_name, line_no).  One
    aggregate with a partial step, so an id resent very often is no hot key.
    """
    order = ["landed_at", "file_name", "line_no"]
    rest = [c for c in delivered.columns if c not in [*order, "id_deal"]]
    latest = delivered.groupBy("id_deal").agg(F.max(F.struct(*order, *rest)).alias("t"), F.count("*").alias("n_lines"))
    return latest.select("id_deal", *[f"t.{c}" for c in rest], "t.file_name", "t.line_no", "n_lines")


def candles_with_volume(history: DataFrame, spec: CandleSpec) -> DataFrame:
    """Candles of trimmed symbols with the number of deals, volume, turnover and average price.

    Trades without a volume count as deals and in the prices only; a candle
    without any volume has NULL volume, turnover and average.
    """
    trades = with_bucket(counted_trades(history, spec), spec.width_ms).withColumn("symbol", trim_symbol("symbol"))
    found = trades.groupBy("symbol", "bucket").agg(
        *partial_candle_aggs(),
        F.count("*").alias("n_deals"),
        F.sum(F.when(F.col("price_deal").isNotNull(), F.col("volume"))).alias("volume"),
        F.sum(F.col("price_deal") * F.col("volume").cast("decimal(10,0)")).cast("decimal(38,4)").alias("turnover"),
    )
    average = F.when(F.col("volume") != 0, F.col("turnover").cast("double") / F.col("volume"))
    return found.select("symbol", F.col("bucket").alias("moment"), F.col("first_key.p").alias("open"), "high", "low",
                        F.col("last_key.p").alias("close"), "n_deals", "volume", "turnover", average.alias("vwap"))


def candle_restatements(delivered: DataFrame, spec: CandleSpec) -> DataFrame:
    """Candles that trades landing after their own day changed or created, with old and new prices.

    Both versions of a candle come from one aggregate over the trades.
    """
    trades = with_bucket(counted_trades(delivered, spec), spec.width_ms)
    on_time = F.to_date("landed_at") <= F.to_date("moment")
    key, price = F.when(on_time, order_key()), F.when(on_time, F.col("price_deal"))
    both = trades.groupBy("symbol", "bucket").agg(
        *partial_candle_aggs(),
        F.min(key).alias("old_first"), F.max(price).alias("old_high"), F.min(price).alias("old_low"), F.max(key).alias("old_last"),
    ).select(
        "symbol", F.col("bucket").alias("moment"), F.col("old_first").isNotNull().alias("published"),
        F.col("old_first.p").alias("old_open"), "old_high", "old_low", F.col("old_last.p").alias("old_close"),
        F.col("first_key.p").alias("open"), "high", "low", F.col("last_key.p").alias("close"),
    )
    changed = ~F.col("published")
    for p in PRICES:
        changed |= ~F.col(p).eqNullSafe(F.col(f"old_{p}"))
    return both.where(changed)


def candle_versions(delivered: DataFrame, spec: CandleSpec) -> DataFrame:
    """Every version a candle has had as its trades landed: its prices, and from and to which date they held.

    A version starts on the date on which the candle first exists or any of its
    prices changes; ``known_to`` is NULL for the latest.  So the rows with
    known_from up to a date and known_to after it or NULL are the candles as
    known on that date.  Trades without a landing date are left out.
    """
    trades = with_bucket(counted_trades(delivered, spec), spec.width_ms).withColumn("landed", F.to_date("landed_at")).where("landed is not null")
    daily = trades.groupBy("symbol", "bucket", "landed").agg(*partial_candle_aggs())
    by_date = Window.partitionBy("symbol", "bucket").orderBy("landed")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    merged = {"first_key": F.min, "high": F.max, "low": F.min, "last_key": F.max}
    states = daily.select("symbol", "bucket", "landed", *[f(c).over(so_far).alias(c) for c, f in merged.items()])
    prices = F.struct(F.col("first_key.p").alias("open"), "high", "low", F.col("last_key.p").alias("close"))
    known = states.select("symbol", "bucket", "landed", prices.alias("prices")).withColumn("before", F.lag("prices").over(by_date))
    changed = known.where(F.col("before").isNull() | ~F.col("prices").eqNullSafe(F.col("before")))
    return changed.select("symbol", F.col("bucket").alias("moment"), F.col("landed").alias("known_from"), F.lead("landed").over(by_date).alias("known_to"), "prices.*")


def candle_gaps(candles: DataFrame, spec: CandleSpec) -> DataFrame:
    """Session buckets in which a symbol has no candle, and how many symbols have one.

    Every symbol is expected in every bucket of each day on which any symbol
    has a candle.  Those days, at most the calendar days of the spec, are the
    only rows that reach the Spark driver.  Symbols are trimmed, NULL ignored.
    """
    seen = (candles.select(trim_symbol("symbol").alias("symbol"), "moment").where("symbol is not null")
            .groupBy("symbol", F.to_date("moment").alias("day")).agg(F.collect_set("moment").alias("seen")))
    days = [r["day"] for r in seen.select("day").distinct().collect()]
    every_day = F.array(*[F.lit(d) for d in sorted(days)]).cast("array<date>")

    width, midnight = min(spec.width_ms, 86_400_000), F.col("day").cast("timestamp_ntz")

    def at(ms: int):
        return midnight + F.make_dt_interval(secs=F.lit(ms / 1000).cast("decimal(18,6)"))

    first, last = spec.minute_from * 60_000 // width * width, (spec.minute_to * 60_000 - 1) // width * width
    session = F.sequence(at(first), at(last), F.make_dt_interval(secs=F.lit(width / 1000).cast("decimal(18,6)")))
    expected = seen.select("symbol").distinct().select("symbol", F.explode(every_day).alias("day"))
    gaps = expected.join(seen, ["symbol", "day"], "left").select(
        "symbol", F.explode(F.when(F.col("seen").isNull(), session).otherwise(F.array_except(session, "seen"))).alias("moment"))
    active = seen.select(F.explode("seen").alias("moment")).groupBy("moment").agg(F.count("*").alias("n_active"))
    return gaps.join(active, "moment", "left").select("symbol", "moment", F.coalesce("n_active", F.lit(0)).alias("n_active"))

"""Many candle configurations from one scan of the trades.

Trades are first reduced to fine candle states whose width ``g`` divides
60,000 ms and every requested width.  A fine bucket then lies inside one
minute of one day, so each configuration's date and session tests can be
applied to the fine bucket start exactly, and each requested bucket is a
union of whole fine buckets (all buckets count from midnight).  The coarse
candles are merges of fine states, which carry their open and close order
keys, so the result equals running every configuration alone.

Only the fine states, far fewer than trades, meet the configuration table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timeops import MS_PER_DAY, candle_start, minute_of_day, ntz_literal
from candlewick.operators.candles import finish_candles, merge_candle_aggs, partial_candle_aggs

def fine_width(widths: list[int]) -> int:
    """Greatest width dividing one minute and every requested width."""
    return reduce(math.gcd, [int(w) for w in widths], 60_000)


# The divisors of one minute in ms, largest first: every fine width is one.
_MINUTE_DIVISORS = sorted((d for d in range(1, 60_001) if 60_000 % d == 0), reverse=True)


def fine_width_col(width_ms) -> "F.Column":
    """Per row, the greatest divisor of one minute that divides ``width_ms``."""
    w = F.col(width_ms) if isinstance(width_ms, str) else width_ms
    return F.coalesce(*[F.when(w % d == 0, F.lit(d)) for d in _MINUTE_DIVISORS])


def candles_for_specs(trades: DataFrame, specs: DataFrame, key: str = "spec_id") -> DataFrame:
    """Candles of every row of ``specs``, tagged with its ``key``.

    ``specs`` holds resolved, valid parameters: ``key``, ``width_ms``,
    ``date_from`` and ``date_to`` (dates, the end exclusive) and
    ``minute_from`` and ``minute_to`` (session minutes, the end exclusive).

    The trades are scanned once.  Each is tagged with the fine widths (greatest
    divisor of one minute that divides a width) of the specs whose combined
    dates and session it lies in, so a one-millisecond spec over five minutes
    does not force millisecond states over the whole day for every spec.  Fine
    states then join the specs of their fine width.  Only one summary per fine
    width reaches the Spark driver.
    """
    # From a day on every width gives one bucket per day.
    specs = (specs.select(key, F.least("width_ms", F.lit(MS_PER_DAY)).alias("width_ms"), "date_from", "date_to",
                          "minute_from", "minute_to")
             .filter((F.col("date_from") < F.col("date_to")) & (F.col("minute_from") < F.col("minute_to")))
             .withColumn("_fine", fine_width_col("width_ms")))
    groups = specs.groupBy("_fine").agg(
        F.min("date_from").alias("lo"), F.max("date_to").alias("hi"),
        F.min("minute_from").alias("mlo"), F.max("minute_to").alias("mhi"),
    ).collect()
    m = F.col("moment")
    minute = minute_of_day(m)
    tags = [F.when((m >= ntz_literal(g["lo"])) & (m < ntz_literal(g["hi"])) & (minute >= g["mlo"]) & (minute < g["mhi"]),
                   F.lit(g["_fine"])) for g in groups] or [F.lit(None).cast("int")]
    span = ((m >= ntz_literal(min(g["lo"] for g in groups))) & (m < ntz_literal(max(g["hi"] for g in groups)))
            if groups else F.lit(False))
    counted = trades.select("symbol", "moment", "id_deal", "price_deal").filter(span)
    if len(groups) == 1:  # no trade is needed twice
        tagged = counted.filter(tags[0].isNotNull()).withColumn("_fine", F.lit(groups[0]["_fine"]))
    else:
        tagged = counted.withColumn("_fine", F.explode(F.array_compact(F.array(*tags))))
    width = groups[0]["_fine"] if len(groups) == 1 else F.col("_fine")
    states = (
        tagged.withColumn("bucket", candle_start(m, width))
        .groupBy("_fine", "symbol", "bucket").agg(*partial_candle_aggs())
        .withColumnRenamed("bucket", "moment")
    )
    joined = states.join(specs, "_fine").filter(
        (m >= F.col("date_from").cast("timestamp_ntz")) & (m < F.col("date_to").cast("timestamp_ntz"))
        & (minute >= F.col("minute_from")) & (minute < F.col("minute_to")))
    coarse = joined.withColumn("moment", candle_start(m, F.col("width_ms")))
    merged = coarse.groupBy(key, "symbol", "moment").agg(*merge_candle_aggs())
    return finish_candles(merged, [key, "symbol", "moment"]).select(key, "symbol", "moment", "open", "high", "low", "close")


def multi_width_candles(trades: DataFrame, widths: list[int], date_from, date_to,
                        time_from: str = "1000", time_to: str = "1800") -> DataFrame:
    """Candles at several widths sharing dates and session, tagged ``width_ms``."""
    from candlewick.functions.spec import CandleSpec

    spark = trades.sparkSession
    rows = []
    for w in sorted(set(int(x) for x in widths)):
        s = CandleSpec(w, date_from, date_to, time_from, time_to)
        rows.append((w, w, s.date_from, s.date_to, s.minute_from, s.minute_to))
    specs = spark.createDataFrame(
        rows, "width_key bigint, width_ms bigint, date_from date, date_to date, minute_from int, minute_to int")
    out = candles_for_specs(trades, specs, key="width_key")
    return out.withColumnRenamed("width_key", "width_ms")

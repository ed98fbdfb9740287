"""Laws of the candle operators, checked against brute-force versions."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from candlewick.functions.spec import CandleSpec
from candlewick.operators import multi, windows
from candlewick.operators.candles import as_trades, candles
from candlewick.plans import table_jobs
from tests.helpers import bag

MAIN = table_jobs.MAIN


def test_prices_lie_within_high_low(spark, sf001):
    c = candles(table_jobs.deals(spark, sf001), MAIN)
    bad = c.filter(F.col("open").isNotNull() & F.col("close").isNotNull()
                   & ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
                      | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))))
    assert bad.count() == 0


def test_independent_of_order_partitioning_and_repeats(spark, sf001):
    d = table_jobs.deals(spark, sf001)
    base = bag(candles(d, MAIN).collect())
    shuffled = d.repartition(13, F.rand(7)).orderBy(F.rand(3))
    assert bag(candles(shuffled, MAIN).collect()) == base
    assert bag(candles(d.unionByName(d), MAIN).collect()) == base


def test_open_close_windows_reduce_to_candles(spark, sf001):
    d = table_jobs.deals(spark, sf001)
    c = {(r.symbol, r.moment): r for r in candles(d, MAIN).collect()}
    for r in windows.with_open(d, MAIN).collect():
        assert c[(r.symbol, r.bucket)].open == r.open
    for r in windows.with_close(d, MAIN).collect():
        assert c[(r.symbol, r.bucket)].close == r.close


def test_running_close_matches_window_definition(spark, sf001):
    from pyspark.sql import Window

    d = table_jobs.deals(spark, sf001)
    got = windows.with_close(d, MAIN, running=True)
    w = (Window.partitionBy("symbol", "bucket")
         .orderBy(F.col("moment"), F.col("id_deal").asc_nulls_first(), F.col("price_deal").asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    brute = windows.with_open(d, MAIN).drop("open").withColumn("close_so_far", F.last("price_deal").over(w))
    assert bag(got.collect()) == bag(brute.collect())


def test_multi_width_equals_single_widths(spark, sf001):
    d = table_jobs.deals(spark, sf001)
    widths = [1500, 60_000, 420_000, 86_400_000]
    out = multi.multi_width_candles(d, widths, MAIN.date_from, MAIN.date_to, "0930", "1905")
    got = {}
    for r in out.collect():
        got.setdefault(r.width_ms, []).append(tuple(r)[1:])
    for w in widths:
        spec = CandleSpec(w, MAIN.date_from, MAIN.date_to, "0930", "1905")
        assert bag(got[w]) == bag(candles(d, spec).collect()), w


def test_trimmed_symbols_merge(spark):
    t = spark.createDataFrame(
        [(" A", dt.datetime(2023, 1, 9, 10, 0, 1), 1, 1.0), ("A ", dt.datetime(2023, 1, 9, 10, 0, 2), 2, 3.0),
         ("a", dt.datetime(2023, 1, 9, 10, 0, 3), 3, 5.0), (None, dt.datetime(2023, 1, 9, 10, 0, 4), 4, 6.0)],
        "symbol string, moment timestamp_ntz, id_deal bigint, price_deal double")
    rows = candles(as_trades(t, trim=True), dataclasses.replace(MAIN)).collect()
    assert sorted((r.symbol or "", float(r.open), float(r.close)) for r in rows) == [
        ("", 6.0, 6.0), ("A", 1.0, 3.0), ("a", 5.0, 5.0)]

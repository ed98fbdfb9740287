"""Sequences of trades and candles against plain loops; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick import CandleSpec
from candlewick.operators import checks, correlations, deliveries, rollup, sequences, signals, spreads
from tests.helpers import bag

START = datetime(2023, 1, 9, 10)
TRADE = "symbol string, moment timestamp_ntz, id_deal long, price_deal decimal(15,4), volume int"
CANDLE = "symbol string, moment timestamp_ntz, open decimal(15,4), high decimal(15,4), low decimal(15,4), close decimal(15,4)"


def trades(n: int, seed: int) -> list[tuple]:
    """Most trades are of one symbol, many at one moment."""
    rng = random.Random(seed)
    return [(rng.choice(["A", "A ", " A", "A", "B", "b", None]), START + timedelta(seconds=rng.randrange(n // 4)), i, Decimal(rng.randint(1, 99)), rng.choice([None, -1, 0, 3, 40, 900])) for i in range(n)]


def test_volume_bars(spark):
    rows = trades(2000, 1)
    want, volume = {}, Counter()
    for symbol, moment, i, price, v in sorted((r for r in rows if r[0] and (r[4] or 0) > 0), key=lambda r: (r[1], r[2])):
        bar = want.setdefault((symbol.strip(), volume[symbol.strip()] // 1000), [])
        bar.append((moment, price, v))
        volume[symbol.strip()] += v
    expected = [(*k, b[0][0], b[-1][0], b[0][1], max(p for _, p, _ in b), min(p for _, p, _ in b), b[-1][1], len(b), sum(v for *_, v in b)) for k, b in want.items()]
    found = sequences.volume_bars(spark.createDataFrame(rows, TRADE), 1000)
    assert bag(found.collect()) == bag(expected)
    assert sequences.volume_bars(spark.createDataFrame([], TRADE), 1000).count() == 0


def test_trade_bursts(spark):
    rows = [(s, m and START + (m - START) * 7, *rest) for s, m, *rest in trades(1200, 5)] + [("A", None, 1, Decimal(1), 1)]
    want = {}
    for symbol, moment, _, price, v in sorted((r for r in rows if r[0] and r[1]), key=lambda r: r[1]):
        runs = want.setdefault(symbol.strip(), [])
        if not runs or moment - runs[-1][-1][0] > timedelta(seconds=14):
            runs.append([])
        runs[-1].append((moment, price, v))
    total = lambda run: sum(v for *_, v in run if v is not None) if any(v is not None for *_, v in run) else None
    expected = [(s, r[0][0], r[-1][0], max(p for _, p, _ in r), min(p for _, p, _ in r), len(r), total(r)) for s, runs in want.items() for r in runs]
    assert len(expected) > 50
    assert bag(sequences.trade_bursts(spark.createDataFrame(rows, TRADE).repartition(5), 14).collect()) == bag(expected)
    assert sequences.trade_bursts(spark.createDataFrame([], TRADE), 14).count() == 0


def test_bursts_run_on_over_many_parts(spark):
    rows = spark.range(40_000).select(F.lit("A").alias("symbol"), (F.lit(START) + F.make_dt_interval(secs=F.col("id"))).cast("timestamp_ntz").alias("moment"),
                                      F.lit(1).alias("price_deal"), F.lit(1).alias("volume"))
    burst, = sequences.trade_bursts(rows.where("id != 30000").repartition(8), 2).collect()
    assert (burst.first_moment, burst.last_moment, burst.n_deals) == (START, START + timedelta(seconds=39_999), 39_999)
    assert [r.n_deals for r in sequences.trade_bursts(rows.where("id != 30000"), 1).orderBy("first_moment").collect()] == [30_000, 9_999]


@pytest.mark.parametrize("minutes", [1, 7])
def test_price_range_reaches_back_over_blocks(spark, minutes):
    rows = trades(1500, 6) + [("A", None, 1, Decimal(1), 1), ("A", datetime(1969, 12, 31, 23, 59, 59, 500_000), 2, Decimal(5), 1), ("A", datetime(1970, 1, 1), 3, None, 1), ("C", START, 4, None, 1)]
    rows += rows[:20]
    known = [(s.strip(), m, i, p) for s, m, i, p, _ in rows if s and m]
    expected = []
    for s, m, i, p in known:
        near = [q for t, n, _, q in known if t == s and m - timedelta(minutes=minutes) <= n <= m and q is not None]
        expected.append((s, m, i, p, max(near, default=None), min(near, default=None)))
    assert bag(spreads.with_price_range(spark.createDataFrame(rows, TRADE), minutes).collect()) == bag(expected)


def test_candle_quartiles(spark):
    at = [START, START + timedelta(minutes=4), START + timedelta(minutes=5)]
    rows = [("A", at[0], 1, Decimal(1), 1), ("A", at[0], 2, Decimal(2), 1), ("A", at[1], 3, Decimal(4), 1), ("A", at[1], 4, Decimal(9), 1), ("A", at[1], 5, None, 1), ("A", at[2], 6, Decimal(7), 1), (None, at[2], 7, Decimal(3), 1)]
    found = spreads.candle_quartiles(spark.createDataFrame(rows, TRADE), CandleSpec.of(300_000, "20230101", "20240101", "1000", "1800"))
    assert bag(found.collect()) == bag([("A", at[0], 1.75, 3.0, 5.25, 4), ("A", at[2], 7.0, 7.0, 7.0, 1), (None, at[2], 3.0, 3.0, 3.0, 1)])


def test_last_price_is_strictly_earlier(spark):
    deals, quotes = trades(800, 2), trades(300, 3)
    deals += deals[:50] + [("A", None, 1, Decimal(1), 1), ("C", START, None, None, 1)]
    expected = []
    for symbol, moment, i, price, _ in deals:
        before = [(m, j, p) for s, m, j, p, _ in quotes if symbol and moment and s and s.strip() == symbol.strip() and m < moment]
        m, _, p = max(before, default=(None, None, None))
        expected.append((symbol, moment, i, price, m, p, price - p if price is not None and p is not None else None))
    found = sequences.with_last_price(*(spark.createDataFrame(r, TRADE) for r in (deals, quotes)))
    assert bag(found.collect()) == bag(expected)


def test_a_busy_symbol_spans_many_parts(spark):
    rows = spark.range(40_000).select(F.lit("A").alias("symbol"), (F.lit(START) + F.make_dt_interval(secs=F.col("id"))).cast("timestamp_ntz").alias("moment"), F.col("id").alias("id_deal"))
    sizes = [r["count"] for r in sequences.in_parts(rows.repartition(8), "symbol", "moment").groupBy("part").count().collect()]
    assert sum(sizes) == 40_000 and (len(sizes) == 1 or max(sizes) < 20_000)


@pytest.fixture(scope="module")
def walks():
    """Candles whose close moves by steps, with equal neighbours and missing values."""
    rng, rows = random.Random(4), []
    for symbol in ("A", "B", None):
        close, way = 100, 1
        for i in range(900):
            way = -way if rng.random() < 0.2 else way
            close += way * rng.choice([0, 1, 1, 1, 2])
            given = None if rng.random() < 0.02 else Decimal(close)
            rows.append((symbol, START + timedelta(minutes=5 * i), given and given + rng.randint(-1, 1), Decimal(close + 1), Decimal(close - 1), given))
    return rows


def _by_symbol(rows, *needed):
    return {s: sorted(r for r in rows if r[0] == s and None not in [r[i] for i in needed]) for s in ("A", "B")}


def test_price_patterns(spark, walks):
    want = []
    for symbol, c in _by_symbol(walks, 5).items():
        for i in range(1, len(c) - 1):
            for way, kind in ((1, "top"), (-1, "bottom")):
                a = b = i
                while a > 0 and way * (c[a][5] - c[a - 1][5]) > 0:
                    a -= 1
                while b < len(c) - 1 and way * (c[b][5] - c[b + 1][5]) > 0:
                    b += 1
                if i - a >= 3 and b - i >= 3:
                    want.append((symbol, c[i][1], kind, c[i][5], c[a][1], c[a][5], c[b][1], c[b][5]))
    assert want and bag(signals.price_patterns(spark.createDataFrame(walks, CANDLE)).collect()) == bag(want)


def test_breakout_holdings(spark, walks):
    want = []
    for symbol, c in _by_symbol(walks, 2, 5).items():
        held = None
        for i in range(20, len(c) - 1):
            before, after = c[i - 20 : i], c[i + 1]
            if c[i][5] > max(r[3] for r in before) and not held:
                held = (symbol, after[1], after[2])
            elif c[i][5] < min(r[4] for r in before) and held:
                want.append((*held, after[1], after[2], after[2] - held[2]))
                held = None
        want += [(*held, None, None, None)] if held else []
    assert want and bag(signals.breakout_holdings(spark.createDataFrame(walks, CANDLE)).collect()) == bag(want)


def test_versions_of_a_candle(spark):
    day = lambda d: datetime(2023, 1, d, 20)
    rows = [
        ("A", START, 2, Decimal(5), day(9)), ("A", START, 2, Decimal(5), day(10)),  # resent unchanged
        ("A", START, 1, Decimal(7), day(12)), ("A", START, 3, Decimal(6), day(12)), (None, START, 4, None, day(11)), (None, START, 5, Decimal(1), day(13)),
    ]
    spec = CandleSpec.of(300_000, "20230101", "20240101", "1000", "1800")
    found = deliveries.candle_versions(spark.createDataFrame(rows, TRADE.replace("volume int", "landed_at timestamp_ntz")), spec)
    dated = found.select("symbol", F.dayofmonth("known_from"), F.dayofmonth("known_to"), "open", "high", "low", "close")
    assert bag(dated.collect()) == bag([("A", 9, 12, 5.0, 5.0, 5.0, 5.0), ("A", 12, None, 7.0, 7.0, 5.0, 6.0), (None, 11, 13, None, None, None, None), (None, 13, None, None, 1.0, 1.0, 1.0)])


@pytest.mark.parametrize("block", [128, 3])
def test_symbol_correlations(spark, monkeypatch, block):
    monkeypatch.setattr(correlations, "BLOCK", block)
    rng, names = random.Random(5), [f"S{i}" for i in range(9)]
    prices = {(s, d): rng.randint(-50, 50) for s in names for d in range(30) if rng.random() < 0.7}
    prices |= {("same", d): 5 * d for d in range(30)} | {("once", 3): 1}
    want = {}
    for a in {s for s, _ in prices}:
        for b in {s for s, _ in prices if a < s}:
            days = [d for d in range(30) if (a, d) in prices and (b, d) in prices]
            x, y = (np.diff([prices[s, d] for d in days]) for s in (a, b))
            if len(x) >= 2:
                want[a, b] = len(x), None if x.min() == x.max() or y.min() == y.max() else pytest.approx(np.corrcoef(x, y)[0, 1])
    rows = [(s, START + timedelta(days=d), *[Decimal(p)] * 4) for (s, d), p in prices.items()]
    found = correlations.symbol_correlations(spark.createDataFrame([*rows, (None, START, *[Decimal(1)] * 4)], CANDLE)).collect()
    assert len(found) == len(want) and {(r.symbol_a, r.symbol_b): (r.n_changes, r.correlation) for r in found} == want


def test_symbols_of_candles(spark):
    """Spaces around a symbol don't count, its case and inner spaces do, and NULL is no symbol."""
    found = spark.createDataFrame([(s, i) for i, s in enumerate(["A", " A", "A ", "a", "A B", None, "A"])], "symbol string, n int")
    assert bag(checks.distinct_symbols(found).collect()) == bag([("A",), ("a",), ("A B",)])
    assert sorted(r.n for r in checks.for_symbol(found, "A").collect()) == [0, 1, 2, 6]
    assert checks.for_symbol(found, None).count() == 0
    assert checks.most_traded_symbol(found) == "A"


def test_reports_on_trades_and_candles(spark):
    trade = "symbol string, system string, moment timestamp_ntz, id_deal long, price_deal int, volume int, open_pos int, direction string"
    rows = [("A", "F", START, 1, 5, 1, None, "B")] * 3 + [("A", "F", START, 2, p, 1, 1, "B") for p in (5, 6, 6)] + [("A", "F", START, i, 1, 1, 1, "S") for i in (3, None, None)]
    assert bag(checks.duplicate_deal_ids(spark.createDataFrame(rows, trade)).collect()) == bag([(1, 3, 1), (2, 3, 2)])

    stored = [("A", 3, 5, 1, 4), ("B", None, 5, 5, None), ("C", 6, 5, 1, 4), ("D", 3, 5, 1, 0), ("E", 2, 1, 3, 2)]
    table = spark.createDataFrame([(s, f"2023010910{i}000000", *p) for i, (s, *p) in enumerate(stored)], "symbol string, moment string, open int, high int, low int, close int")
    assert sorted(r.symbol for r in checks.candle_sanity_violations(table).collect()) == ["C", "D", "E"]

    raw = spark.createDataFrame([("A", 1), (" A", 1), (" A", 2), ("B", 1), (None, 1)], "symbol string, moment int")
    assert bag(checks.trimmed_symbol_collisions(raw).collect()) == bag([("A", 2, 1)])

    finer = [("A", "20230109100500000", None, 9, 2, 3), ("A", "20230109100000000", 4, 7, 1, 5), ("A", "20230110100000000", 8, 8, 8, 8)]
    daily = rollup.daily_rollup(spark.createDataFrame(finer, "symbol string, moment string, open int, high int, low int, close int"))
    assert bag(daily.collect()) == bag([("A", "20230109000000000", 4, 9, 1, 3), ("A", "20230110000000000", 8, 8, 8, 8)])

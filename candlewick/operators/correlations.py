"""How the prices of every pair of symbols move together.

Each pair has its own dates, those on which both symbols have a price, so the
series can't be correlated one by one.  Symbols are dealt into blocks, and a
task takes two blocks and walks over the dates once for all their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols in a block on average.
BLOCK = 128
#: Correlations nearer to 0 count as 0.
LEAST = 1e-6


def _prices(table: pa.Table, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of one block in order, and their prices by day; NaN where there is none."""
    names, row = np.unique(np.array(table["symbol"].to_pylist(), object), return_inverse=True)
    prices = np.full((len(days), len(names)), np.nan)
    prices[np.searchsorted(days, table["day"].to_numpy()), row] = table["price"].to_numpy()
    return names, prices


def _correlate(table: pa.Table) -> pa.Table:
    """Number of common changes and correlation of all pairs of two blocks' symbols."""
    days, side = np.unique(table["day"].to_numpy()), table["first"].to_numpy()
    alone = table["row"][0] == table["column"][0]
    left, a = _prices(table.filter(pa.array(side)), days)
    right, b = (left, a) if alone else _prices(table.filter(pa.array(~side)), days)
    shape = len(left), len(right)
    n, before = np.zeros(shape), np.full((2, *shape), np.nan)
    mean, square, product = np.zeros((2, *shape)), np.zeros((2, *shape)), np.zeros(shape)
    low, high = np.full((2, *shape), np.inf), np.full((2, *shape), -np.inf)
    for x, y in zip(a, b, strict=True):
        now = np.stack(np.broadcast_arrays(x[:, None], y[None]))
        common = ~np.isnan(now).any(0)
        counted = common & ~np.isnan(before[0])
        change = np.where(counted, now - before, 0)
        before = np.where(common, now, before)
        n += counted
        off = np.where(counted, change - mean, 0)
        mean += off / np.maximum(n, 1)
        left_over = np.where(counted, change - mean, 0)
        square += off * left_over
        product += off[0] * left_over[1]
        low, high = np.where(counted, np.minimum(low, change), low), np.where(counted, np.maximum(high, change), high)
    moving = (low < high).all(0)
    value = np.where(moving, product / np.sqrt(np.where(moving, square[0] * square[1], 1)), 0).clip(-1, 1)
    value[np.abs(value) < LEAST] = 0
    # Within one block each pair comes up twice, and a symbol beside itself.
    i, j = np.nonzero((n >= 2) & (left[:, None] < right[None] if alone else True))
    first = left[i] < right[j]
    names = np.where(first, left[i], right[j]), np.where(first, right[j], left[i])
    return pa.table({"symbol_a": pa.array(names[0], pa.string()), "symbol_b": pa.array(names[1], pa.string()), "n_changes": pa.array(n[i, j].astype(np.int64)), "correlation": pa.array(value[i, j], mask=~moving[i, j])})


def symbol_correlations(candles: DataFrame) -> DataFrame:
    """Pearson correlation of the changes in close of each pair of symbols, between the dates on which both have one.

    Takes daily candles.  Pairs with fewer than two changes give no row, and the
    correlation is NULL if all changes of either symbol are equal.  Candles
    without a symbol or close are left out.
    """
    closes = candles.where("symbol is not null and close is not null").select(
        "symbol", F.datediff("moment", F.lit("1970-01-01")).alias("day"), (F.col("close") * 10_000).cast("double").alias("price")).checkpoint()
    blocks = closes.select("symbol").distinct().count() // BLOCK + 1
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = closes.select("*", own.alias("own"), other.alias("other")).select("symbol", "day", "price", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), (F.col("own") <= F.col("other")).alias("first"))
    return dealt.groupBy("row", "column").applyInArrow(_correlate, "symbol_a string, symbol_b string, n_changes long, correlation double")

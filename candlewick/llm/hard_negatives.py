"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products of whole numbers.  Several candidates share one wide
integer: their components are shifted to be non-negative and laid into separate
fields, wide enough that no sum runs over into the next.  One multiplication by
an anchor's component then serves all of them, and each field of the sum is one
candidate's exact score.  Up to 53 bits such integers are exact as doubles, so
whole blocks are multiplied as matrices.

Anchors and candidates meet in blocks of bounded size, so work spreads over all
tasks however many rows share a label.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Anchors and candidates in a block on average, and anchors multiplied at once.
ANCHORS, CANDIDATES, ROWS = 2048, 16384, 128
#: Components are whole numbers of 1 / SCALE, rounded down.
SCALE = 256
#: Bits of whole numbers that doubles hold exactly.
EXACT_BITS = 53
_LONGEST = (1 << 63) - 1


def whole(values: np.ndarray) -> np.ndarray:
    """Components as whole numbers: doubles, or Python's integers where doubles of their products would round."""
    if np.abs(values).max(initial=0) < 1 << 20:
        return np.floor(values * SCALE)
    return np.array([floor(Fraction(x) * SCALE) for x in values.ravel().tolist()], object).reshape(values.shape)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of a and b, which hold whole numbers; those beyond 64 bits become the nearest that fit."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    low_a, low_b = a.min(), b.min()
    a, b = a - low_a, b - low_b
    field = max(1, (int(a.max()) * int(b.max()) * a.shape[1]).bit_length())
    exact = a.dtype != object and b.dtype != object and field <= EXACT_BITS
    fields = EXACT_BITS // field if exact else 4
    if not exact:
        a, b, low_a, low_b = (np.vectorize(int, otypes=[object])(x) for x in (a, b, low_a, low_b))
        low_a, low_b = int(low_a), int(low_b)
    n = len(b)
    padded = np.concatenate([b, np.zeros((-n % fields, b.shape[1]), b.dtype)]).reshape(-1, fields, b.shape[1])
    packed = sum(padded[:, i] * (1 << i * field) for i in range(fields))
    wide = a @ packed.T
    wide = wide.astype(np.int64) if exact else wide
    scores = np.stack([(wide >> i * field) & ((1 << field) - 1) for i in range(fields)], 2).reshape(len(a), -1)[:, :n]
    # Take out what the shifts have added.
    added = low_b * a.sum(1)[:, None] + low_a * b.sum(1)[None] + a.shape[1] * low_a * low_b
    return scores + added.astype(np.int64) if exact else np.clip(scores + added, -_LONGEST - 1, _LONGEST).astype(np.int64)


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first; of equal ones the first."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        at = np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((at, -scores[at]))] if len(scores) else at


def _sides(table: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """Anchors, candidates by ascending id, and their vectors."""
    side = table["anchor"].to_numpy()
    parts = table.filter(pa.array(side)), table.filter(pa.array(~side)).sort_by("id")
    return *parts, *(whole(p["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(p), -1)) if len(p) else np.zeros((0, 1)) for p in parts)


def _positives(table: pa.Table, k: int) -> pa.Table:
    """Each anchor's k best rows of its label in one block of candidates."""
    anchors, rows, a, b = _sides(table)
    ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    own = list(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), strict=True))
    for first in range(0, len(a), ROWS):
        for (anchor, label), scores in zip(own[first:], products(a[first : first + ROWS], b), strict=False):
            same = np.flatnonzero((labels == label) & (ids != anchor))
            found += [(anchor, int(ids[i]), int(scores[i])) for i in same[highest(scores[same], k)]]
    return pa.table({n: pa.array([r[i] for r in found], pa.int64()) for i, n in enumerate(("anchor_id", "positive_id", "positive_score"))})


def _negatives(table: pa.Table, k: int, least: int, most: int) -> pa.Table:
    """For each positive of an anchor, the k best rows of other labels in one block that score close enough to it."""
    anchors, rows, a, b = _sides(table)
    ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    own = list(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")), strict=True))
    for first in range(0, len(a), ROWS):
        for (anchor, label, positives), scores in zip(own[first:], products(a[first : first + ROWS], b), strict=False):
            other = np.flatnonzero(labels != label)
            scores = scores[other]
            for p in positives:
                low, high = -(-least * p["score"] // 100), min(most * p["score"] // 100, _LONGEST)
                near = np.flatnonzero((scores >= low) & (scores <= high)) if low <= high else other[:0]
                found += [(anchor, p["id"], int(ids[other[i]]), p["score"], int(scores[i])) for i in near[highest(scores[near], k)]]
    return pa.table({n: pa.array([r[i] for r in found], pa.int64()) for i, n in enumerate(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))})


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank from 1, negative_id and both scores.

    anchors names the keys of the anchors.  A row's score is the inner product
    of its and the anchor's components, each in whole 1 / SCALE, rounded down.
    An anchor's positives are the other rows of its label with the highest
    scores.  Negatives have another label and at least ``least`` and at most
    ``most`` percent of the positive's score.  Equal scores rank by key.

    Rows without a key or label take no part, nor do null and empty vectors and
    those with a null or non-finite component.  Vectors of different length are
    never compared.  Keys and labels are whole numbers, and keys are unique.
    Scores beyond 64 bits count as the nearest that fit.  Anchors without a
    positive or negative give no row.  Further columns are ignored.
    """
    v = F.col(f"`{vector}`")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), v.alias("vector")).where(usable).withColumn("size", F.size("vector"))
    chosen = rows.join(anchors.select(F.col(f"`{key}`").cast("long").alias("id")).distinct(), "id", "left_semi").checkpoint()
    deals = {True: chosen.count() // ANCHORS + 1, False: rows.count() // CANDIDATES + 1}

    def beside(side: DataFrame, anchor: bool) -> DataFrame:
        """Every row in its block, once for each block of the other side."""
        own, other = ("row", "column") if anchor else ("column", "row")
        return side.withColumn("anchor", F.lit(anchor)).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(deals[anchor]))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(deals[not anchor] - 1).cast("long"))))

    def best(found: DataFrame, group: list[str], of: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(f"{of}_score"), f"{of}_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    blocks = ["size", "row", "column"]
    pairs = beside(chosen, True).unionByName(beside(rows, False)).groupBy(*blocks).applyInArrow(lambda t: _positives(t, positives), "anchor_id long, positive_id long, positive_score long")
    held = best(pairs, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    known = chosen.join(held, "id").checkpoint()
    candidates = beside(rows, False).withColumn("positives", F.lit(None).cast(known.schema["positives"].dataType))
    triples = beside(known, True).unionByName(candidates).groupBy(*blocks).applyInArrow(lambda t: _negatives(t, negatives, least, most), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best(triples, ["anchor_id", "positive_id"], "negative", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

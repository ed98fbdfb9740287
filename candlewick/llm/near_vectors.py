"""All pairs of vectors within a cosine, by an exact metric range join.

On the unit sphere a least cosine is a largest distance r.  Pivots drawn from
the vectors split them into cells of the nearest pivot.  By the triangle
inequality, a vector can be within r of another cell's members only if its
distance to that cell's pivot is at most 2r more than to its own; the distance
to the plane between the two pivots narrows this further.  Such vectors are
copied to the other cell, so every cell finds the links of its own members
without the rest.  In many dimensions most vectors are copied to most cells, and
near copies can fill a cell, so cells are cut into blocks and each task compares
two of them.  It returns counts and links to one member of each group, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components

#: Vectors that a cell should have of its own and that a block of a cell holds on average, and most pivots.
CELL_VECTORS, MOST_PIVOTS = 8192, 16384
#: Vectors compared at once with a cell.
ROWS = 512


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows of a matrix."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(whole), -1)


def _unit(rows: np.ndarray | list) -> np.ndarray:
    v = np.array(rows, float)
    v /= np.abs(v).max(1, keepdims=True)  # keeps squares of extreme values finite
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _deal(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], radius: float) -> Iterator[pa.RecordBatch]:
    """Send each vector to its own cell and to those whose members can be near."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch["vector"]])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            part = batch.take(pa.array(at))
            if size not in pivots:  # too rare for a pivot: one cell
                cell, row, home = np.full(len(at), -1), np.arange(len(at)), np.ones(len(at), bool)
            else:
                p, v = pivots[size], _unit(_matrix(part["vector"]))
                square = np.maximum(0, 2 - 2 * v @ p.T)
                own = square.argmin(1)
                least = square[np.arange(len(v)), own]
                apart = np.sqrt(np.maximum(0, 2 - 2 * p @ p.T))
                near = np.sqrt(square) <= np.sqrt(least)[:, None] + 2 * radius + 1e-9
                near &= square - least[:, None] <= 2 * apart[own] * radius + 1e-9
                near[np.arange(len(v)), own] = True
                row, cell = np.nonzero(near)
                home = own[row] == cell
            out = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(np.full(len(row), size, np.int32)), pa.array(cell.astype(np.int32)), pa.array(home)], names=[*out.schema.names, "size", "cell", "home"])


def _in_blocks(dealt: DataFrame) -> DataFrame:
    """Every block of a cell's own members (row) beside every block of all that the cell holds."""
    cells = dealt.groupBy("size", "cell").agg(F.count("*").alias("all"), F.count_if("home").alias("own")).where("own > 0")
    blocks = {c: F.ceil(F.col(c) / CELL_VECTORS).cast("int") for c in ("own", "all")}
    cells = cells.select("size", "cell", *[n.alias(c) for c, n in blocks.items()])  # as many as pivots and lengths
    mine = {c: F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in blocks}
    each = lambda c, pair: F.transform(F.sequence(F.lit(0), F.col(c) - 1), pair)
    place = lambda own, other, row: F.struct(own.alias("block"), other.alias("other"), F.lit(row).alias("row"))
    columns = each("own", lambda i: place(i, mine["all"], False))
    places = F.when(F.col("home"), F.concat(columns, each("all", lambda i: place(mine["own"], i, True)))).otherwise(columns)
    return dealt.join(F.broadcast(cells), ["size", "cell"]).select("vector", "id", "copies", "size", "cell", F.inline(places))


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Count the links of one block's vectors to another's, and join each group of linked vectors to its first."""
    side = table["row"].to_numpy()
    own, other = table.filter(pa.array(side)), table.filter(pa.array(~side))
    if not own.num_rows or not other.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    a, b, weight = _unit(_matrix(own["vector"])), _unit(_matrix(other["vector"])), other["copies"].to_numpy()
    ids, place = np.unique(np.concatenate([own["id"].to_numpy(), other["id"].to_numpy()]), return_inverse=True)
    of_a, of_b = place[: len(a)], place[len(a) :]
    short, parent = b.astype(np.float32).T, np.arange(len(ids))

    def roots(x: np.ndarray) -> np.ndarray:
        up = parent[x]
        while (parent[up] != up).any():
            up = parent[up]
        return up

    links = np.zeros(len(ids), np.int64)
    for first in range(0, len(a), ROWS):
        rows = slice(first, first + ROWS)
        r, c = np.nonzero(a[rows].astype(np.float32) @ short >= least - 1e-4)
        r += first
        parts = range(0, len(r), 1 << 16)
        exact = np.concatenate([np.einsum("ij,ij->i", a[r[i : i + (1 << 16)]], b[c[i : i + (1 << 16)]]) >= least for i in parts] or [np.zeros(0, bool)])
        exact |= of_a[r] == of_b[c]
        r, c = r[exact], c[exact]
        links[of_a[rows]] = np.bincount(r - first, weight[c], len(of_a[rows])).astype(np.int64)
        cuts = np.flatnonzero(np.diff(r, prepend=-1, append=-1))
        for i, j in zip(cuts, cuts[1:], strict=False):
            groups = np.unique(roots(np.append(of_b[c[i:j]], of_a[r[i]])))
            parent[groups] = groups[0]
    root = roots(np.arange(len(ids)))
    told = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[told], "root": ids[root[told]], "links": links[told]})


def link(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per row of vectors: key, n_links, component_id and kept.

    Vectors are linked if their cosine, in double precision, is ``least`` or
    more.  n_links counts the other rows linked directly, component_id is the
    smallest key reachable over links, and kept marks the row with that key.
    Null, empty and zero vectors, those with null or non-finite components and
    rows without a key link with nothing, nor do vectors of different length.
    Equal vectors are compared once.  Further columns are ignored.
    """
    v = F.col(f"`{vector}`")
    usable = F.col(f"`{key}`").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.when(usable, v).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    wanted = min(MOST_PIVOTS, distinct.count() // CELL_VECTORS + 1)
    drawn = [r["vector"] for r in distinct.orderBy(F.xxhash64("id")).limit(wanted).select("vector").collect()]
    pivots = {n: _unit([p for p in drawn if len(p) == n]) for n in {len(p) for p in drawn}}
    radius = float(np.sqrt(max(0.0, 2 - 2 * least)))
    kind = distinct.schema["vector"].dataType.simpleString()
    dealt = distinct.mapInArrow(lambda b: _deal(b, pivots, radius), f"vector {kind}, id long, copies long, size int, cell int, home boolean")
    found = _in_blocks(dealt).groupBy("size", "cell", "block", "other").applyInArrow(lambda t: _compare(t, least), "id long, root long, links long").checkpoint()

    joined = components(found.select("id", "root")).select(F.col("node").alias("id"), "component")
    # Each vector has met itself once.
    counts = found.groupBy("id").agg((F.sum("links") - 1).alias("links")).join(joined, "id", "left")
    groups = distinct.join(counts, "id").select("vector", "links", F.coalesce("component", "id").alias("component"))
    linked = rows.join(groups, "vector", "left")
    component = F.coalesce("component", "id")
    return linked.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))

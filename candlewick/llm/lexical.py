"""The best documents for each of a set of queries, ranked by the weights of shared terms.

Documents are indexed in segments.  The list of documents that hold a term is
cut into blocks of documents with similar terms, and each block stores the
largest weight that any of its documents gives each term.  The summary bounds
the score of the whole block from above, so a block is skipped only if no
document in it can enter a query's best.  A query reads the lists of its terms
from the weightiest down and stops when the terms left over can't suffice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm import words as W

#: Queries answered in one pass over the documents, on average.
QUERIES = 1000
#: Documents in a block on average, and entries of all lists in a segment.
BLOCK, ENTRIES = 64, 1 << 18
#: Summaries are whole multiples of this, rounded up.
UNIT = 1 << 16


class Query(NamedTuple):
    """Places of the distinct terms in the table of all queries' terms, and how often each occurs."""

    places: np.ndarray
    counts: np.ndarray


class Best(NamedTuple):
    """The highest scores so far, highest first, and their documents."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:k]
        return Best(scores[order], ids[order])

    def least(self, k: int) -> int:
        """A lower score can't enter."""
        return int(self.scores[-1]) if len(self.scores) == k else 1


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    n = ends - starts
    return np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())


class Segment:
    """Some documents with the weights of their terms, and the list of each term."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, places: np.ndarray, weights: np.ndarray, terms: int) -> None:
        self.ids, self.offsets, self.places, self.weights, self.terms = ids, offsets, places, weights, terms
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        order = np.argsort(places, kind="stable")
        self.listed, self.cuts = owner[order], np.searchsorted(places[order], np.arange(terms + 1))
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, places, weights)
        # Similar documents lie close to each other in a few random directions.
        directions = np.random.default_rng(0).normal(size=(terms, 16)).astype(np.float32)
        filled = np.diff(offsets) > 0
        self.sketch = np.zeros((len(ids), 16), np.float32)
        if filled.any():
            self.sketch[filled] = np.add.reduceat(directions[places] * np.sqrt(weights)[:, None].astype(np.float32), offsets[:-1][filled])
        self.sketch /= np.linalg.norm(self.sketch, axis=1, keepdims=True) + 1e-9
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents of the term's list in order of their blocks, where each block begins, and the summaries; made on first use."""
        if term not in self.blocks:
            docs = self.listed[self.cuts[term] : self.cuts[term + 1]]
            nearest = (self.sketch[docs] @ self.sketch[docs[::BLOCK]].T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            first = np.diff(nearest, prepend=-1) != 0
            block = np.cumsum(first) - 1
            starts, ends = self.offsets[docs], self.offsets[docs + 1]
            at = _ranges(starts, ends)
            summary = np.zeros(int(first.sum()) * self.terms, np.int32)
            np.maximum.at(summary, np.repeat(block, ends - starts) * self.terms + self.places[at], (-(-self.weights[at] // UNIT)).astype(np.int32))
            self.blocks[term] = docs, np.append(np.flatnonzero(first), len(docs)), summary.reshape(-1, self.terms)
        return self.blocks[term]

    def search(self, query: Query, best: Best, k: int) -> Best:
        """The k best documents of this segment and of those found before."""
        order = np.argsort(-self.most[query.places] * query.counts, kind="stable")
        places, counts = query.places[order], query.counts[order]
        left = np.cumsum((self.most[places] * counts)[::-1])[::-1]
        wanted = np.zeros(self.terms, np.int64)
        wanted[places] = counts
        seen = np.zeros(len(self.ids), bool)
        for i, term in enumerate(places):
            if left[i] < best.least(k):
                break
            docs, cuts, summary = self.blocks_of(term)
            # Documents with an earlier term have been scored or were ruled out, so only the terms from here on count.
            bounds = summary[:, places[i:]].astype(np.int64) @ counts[i:] * UNIT
            ranked, done, size = np.argsort(-bounds), 0, 1
            while done < len(ranked) and bounds[ranked[done]] >= best.least(k):
                chosen = ranked[done : done + size]
                chosen = chosen[bounds[chosen] >= best.least(k)]
                new = docs[_ranges(cuts[chosen], cuts[chosen + 1])]
                new = new[~seen[new]]
                seen[new] = True
                if len(new):
                    starts, ends = self.offsets[new], self.offsets[new + 1]
                    at = _ranges(starts, ends)
                    scores = np.add.reduceat(self.weights[at] * wanted[self.places[at]], np.cumsum(ends - starts) - (ends - starts))
                    enough = scores >= best.least(k)
                    best = best.with_more(scores[enough], self.ids[new[enough]], k)
                done, size = done + size, size * 2
        return best


def _vectors(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which query terms it holds how often."""
    for batch in batches:
        for block in W.blocks(batch["text"]):
            w = W.words(block, fold_case=True, separators=W.PUNCTUATION)
            place = np.minimum(np.searchsorted(terms, w.codes), max(0, len(terms) - 1))
            known = terms[place] == w.codes if len(terms) else np.zeros(len(w.codes), bool)
            pair, n = np.unique(w.owners()[known] * max(1, len(terms)) + place[known], return_counts=True)
            cuts = np.searchsorted(pair, np.arange(block.texts() + 1) * max(1, len(terms))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int32))) for x in (pair % max(1, len(terms)), n)]
            yield pa.RecordBatch.from_arrays([batch["id"].slice(block.first, block.texts()), pa.array(np.diff(w.offsets)), *lists], names=["id", "n", "places", "counts"])


def _segments(batch: pa.RecordBatch, rarity: np.ndarray, documents: int, length: int) -> Iterator[Segment]:
    """Weigh the terms of a batch and cut it into segments."""
    ids, n = (batch[c].to_numpy() for c in ("id", "n"))
    places, counts = (batch[c].flatten().to_numpy() for c in ("places", "counts"))
    offsets = np.append(0, np.cumsum(batch["places"].value_lengths().to_numpy())).astype(np.int64)
    long = np.repeat(75 + 25 * n * documents // max(1, length), np.diff(offsets))
    tf = counts.astype(np.int64)
    weights = rarity[places] * (1_000_000_000 * tf // (1000 * tf + 12 * long))
    first = 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + ENTRIES, "right")) - 1)
        part = slice(offsets[first], offsets[last])
        yield Segment(ids[first:last], offsets[first : last + 1] - offsets[first], places[part], weights[part], len(rarity))
        first = last


def _best(batches: Iterator[pa.RecordBatch], queries: list[Query], rarity: np.ndarray, documents: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for each query."""
    best = [Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for batch in batches:
        for segment in _segments(batch, rarity, documents, length):
            best = [segment.search(q, b, k) for q, b in zip(queries, best, strict=True)]
    for i, b in enumerate(best):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b.ids), i, np.int32)), pa.array(b.ids), pa.array(b.scores)], names=["query", "id", "score"])


def _answer(rows: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Rank all documents for the few queries of items, which are collected."""
    asked = items.collect()
    block = next(W.blocks(pa.array([r["text"] for r in asked], pa.string()), 1 << 40), None)
    if block is None:
        codes, cuts = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    else:
        w = W.words(block, fold_case=True, separators=W.PUNCTUATION)
        codes, cuts = w.codes, w.offsets
    terms = np.unique(codes)
    queries = [Query(*np.unique(np.searchsorted(terms, codes[a:b]), return_counts=True)) for a, b in zip(cuts, cuts[1:], strict=False)]

    vectors = rows.mapInArrow(lambda b: _vectors(b, terms), "id long, n long, places array<int>, counts array<int>").checkpoint()
    totals = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    held = dict(vectors.select(F.explode("places").alias("place")).groupBy("place").count().collect())
    documents, length = totals["documents"], totals["length"]
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))], np.int64)

    found = vectors.where("id is not null and size(places) > 0").select("id", "n", "places", "counts").mapInArrow(lambda b: _best(b, queries, rarity, documents, length, k), "query int, id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    names = items.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(asked)], f"query int, item {items.schema['item'].dataType.simpleString()}")
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text") -> DataFrame:
    """The k best documents of each row of queries: item, rank from 1, key and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z.  A shared term counts more the rarer it is among documents and the more
    often it occurs in a document for that document's length; terms that a query
    repeats count repeatedly.  Equal scores rank by ascending key, and documents
    without a shared term are never returned, so a query can have fewer than k.

    Null and empty texts hold no term.  Keys of docs are whole numbers; documents
    without one count as documents but aren't returned.  Repeated rows are ranked
    one by one, in docs as in queries.  Further columns are ignored.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    items = queries.select(F.col(f"`{item}`").alias("item"), F.col(f"`{query}`").alias("text"))
    passes = items.count() // QUERIES + 1
    found = [_answer(rows, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i), k) for i in range(passes)]
    return reduce(DataFrame.union, found).toDF(item, "rank", key, "score")

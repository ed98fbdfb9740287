"""Toxicity by the nearest labelled examples.

Texts are vectors of TF-IDF weights over the words and byte 5-grams that tell
toxic examples from others.  The index over the examples is inverted and cut into
blocks; each term keeps its largest weight in each block.  For a text, these
maxima bound the cosine to any example of a block, so blocks are read from the
highest bound down and reading stops once no unread block can hold a nearer
example.  The nearest ones vote with weights that grow with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W

#: Labelled examples to learn from at most, terms of the vectors, examples in a block, and nearest examples that vote.
MOST_EXAMPLES, TERMS, BLOCK, NEIGHBOURS = 20_000, 1024, 64, 15
#: Standard deviations by which a term must be commoner in toxic examples than by chance.
LEAST_EXCESS = 4.0
#: Votes of the prior, and the power of similarity in a vote.
PRIOR_VOTES, SHARPNESS = 0.5, 2

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*range(9, 14)]] = 32


class Index(NamedTuple):
    """Terms in order, their idf, and per block the weights (term x example) with each term's maximum."""

    terms: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray
    labels: np.ndarray
    keys: list
    prior: float
    without: float
    seen: np.ndarray


def grams(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Every byte 5-gram inside one text and every word, and the byte where it starts."""
    b = _FOLD[block.data].astype(np.uint64)
    w = W.words(block, fold_case=True, separators=W.PUNCTUATION)
    names = (w.codes >> np.uint64(2)) | np.uint64(1 << 62)  # beyond all 5-grams
    if len(b) < 5:
        return names, w.starts
    n = len(b) - 4
    g = b[:n].copy()
    for i in range(1, 5):
        g = (g << np.uint64(8)) | b[i : n + i]
    inside = np.ones(n, bool)
    for end in block.offsets[1:-1]:
        inside[max(0, end - 4) : end] = False
    at = np.flatnonzero(inside)
    return np.append(g[at], names), np.append(at, w.starts)


def _slot(g: np.ndarray) -> np.ndarray:
    return (g * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def counted(block: W.Block, terms: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, terms (by place) and how often each term occurs in each text; only known terms."""
    g, at = grams(block)
    likely = seen[_slot(g)]
    g, at = g[likely], at[likely]
    place = np.minimum(np.searchsorted(terms, g), max(0, len(terms) - 1))
    known = terms[place] == g if len(terms) else np.zeros(len(g), bool)
    owner = np.searchsorted(block.offsets, at[known], "right") - 1
    pair, n = np.unique(owner * max(1, len(terms)) + place[known], return_counts=True)
    return pair // max(1, len(terms)), pair % max(1, len(terms)), n


def _term_counts(batches: Iterator[pa.RecordBatch], text: str, label: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch[label].to_numpy(zero_copy_only=False) == 1
        for block in W.blocks(batch[text]):
            g, at = grams(block)
            owner = np.searchsorted(block.offsets, at, "right") - 1
            order = np.lexsort((g, owner))
            g, owner = g[order], owner[order]
            new = np.append(True, (g[1:] != g[:-1]) | (owner[1:] != owner[:-1]))[: len(g)]
            term, which = np.unique(g[new], return_inverse=True)
            hits = toxic[block.first + owner[new]]
            yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int64)), pa.array(np.bincount(which)), pa.array(np.bincount(which, hits).astype(np.int64))], names=["term", "texts", "toxic"])


def _frequencies(batches: Iterator[pa.RecordBatch], text: str, terms: np.ndarray, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(len(terms), np.int64), 0
    for batch in batches:
        n += batch.num_rows
        for block in W.blocks(batch[text]):
            total += np.bincount(counted(block, terms, seen)[1], minlength=len(terms))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.append(n, total))], names=["place", "texts"])


def _vectors(batches: Iterator[pa.RecordBatch], key: str, text: str, label: str, terms: np.ndarray, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch[text]):
            owner, place, n = counted(block, terms, seen)
            cuts = np.searchsorted(owner, np.arange(block.texts() + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int32))) for x in (place, n)]
            part = batch.slice(block.first, block.texts())
            yield pa.RecordBatch.from_arrays([part[key].cast(pa.string()), part[label].cast(pa.int32()), *lists], names=["key", "label", "places", "counts"])


def fit(docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label", most_examples: int = MOST_EXAMPLES) -> Index:
    """Build the index from labelled texts.

    At most ``most_examples`` examples are used, drawn by a hash of their key;
    only they and ``TERMS`` terms reach the driver.  How common a term is comes
    from all of docs.  Examples without a text or label are left out.
    """
    drawn = examples.select(key, text, label).where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).orderBy(F.xxhash64(key), key).limit(most_examples).checkpoint()
    sums = drawn.agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("toxic")).first()
    prior = (sums["toxic"] + 0.5) / (sums["n"] + 5)
    found = drawn.mapInArrow(lambda b: _term_counts(b, text, label), "term long, texts long, toxic long").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    # How much more often than by chance a term stands in toxic examples, in standard deviations.
    excess = (F.col("toxic") - F.col("texts") * prior) / F.sqrt(F.col("texts") * prior * (1 - prior) + 1)
    telling = found.where((excess >= LEAST_EXCESS) & (F.col("toxic") >= 0.5 * F.col("texts"))).orderBy(excess.desc(), "term").limit(TERMS)
    terms = np.array(sorted(r["term"] for r in telling.select("term").collect()), np.int64).astype(np.uint64)
    seen = np.zeros(1 << 20, bool)
    seen[_slot(terms)] = True

    totals = docs.select(text).mapInArrow(lambda b: _frequencies(b, text, terms, seen), "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).collect()
    common = {r["place"]: r["texts"] for r in totals}
    idf = np.log((1 + common.get(-1, 0)) / (1 + np.array([common.get(i, 0) for i in range(len(terms))], float))) + 1

    rows = drawn.mapInArrow(lambda b: _vectors(b, key, text, label, terms, seen), "key string, label int, places array<int>, counts array<int>").collect()
    empty = [r["label"] for r in rows if not r["places"]]
    # Examples that share their rarest term stand together, which keeps the blocks' maxima apart.
    held = sorted((r for r in rows if r["places"]), key=lambda r: (max(r["places"], key=lambda p: idf[p]), r["key"] or ""))
    blocks = -(-len(held) // BLOCK)
    weights = np.zeros((blocks, len(terms), BLOCK), np.float32)
    for i, r in enumerate(held):
        w = (1 + np.log(r["counts"])) * idf[r["places"]]
        weights[i // BLOCK, r["places"], i % BLOCK] = w / np.linalg.norm(w)
    return Index(terms, idf, weights, weights.max(2) if blocks else np.zeros((0, len(terms)), np.float32), np.array([r["label"] for r in held], float), [r["key"] for r in held], prior, (sum(empty) + prior) / (len(empty) + 1), seen)


def nearest(index: Index, places: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest examples of a text with any example term, and their exact cosines, nearest first."""
    q = (1 + np.log(counts)) * index.idf[places]
    q = (q / np.linalg.norm(q)).astype(np.float32)
    bounds = index.maxima[:, places] @ q
    best, at = np.zeros(0, np.float32), np.zeros(0, np.int64)
    for b in np.argsort(-bounds):
        if bounds[b] <= 0 or len(best) == k and bounds[b] < best[-1]:
            break
        own = q @ index.weights[b, places]
        found = np.flatnonzero(own > 0)
        best, at = np.append(best, own[found]), np.append(at, b * BLOCK + found)
        order = np.lexsort((at, -best))[:k]
        best, at = best[order], at[order]
    return at, best


def _scores(batches: Iterator[pa.RecordBatch], text: str, shared) -> Iterator[pa.RecordBatch]:
    index: Index = shared.value
    kind = pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())]))
    for batch in batches:
        for block in W.blocks(batch[text]):
            owner, place, n = counted(block, index.terms, index.seen)
            cuts = np.searchsorted(owner, np.arange(block.texts() + 1))
            scores, evidence = np.full(block.texts(), index.without), [[] for _ in range(block.texts())]
            for i in np.flatnonzero(cuts[1:] > cuts[:-1]):
                at, similarity = nearest(index, place[cuts[i] : cuts[i + 1]], n[cuts[i] : cuts[i + 1]])
                votes = similarity.astype(float) ** SHARPNESS
                scores[i] = (votes @ index.labels[at] + PRIOR_VOTES * index.prior) / (votes.sum() + PRIOR_VOTES)
                evidence[i] = [{"example": index.keys[a], "similarity": float(s), "label": int(index.labels[a])} for a, s in zip(at[:3], similarity[:3], strict=False)]
            part = batch.slice(block.first, block.texts())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(scores, 0, 1)), pa.array(evidence, kind)], names=[*part.schema.names, "score", "evidence"])


def score(docs: DataFrame, index: Index, text: str = "text") -> DataFrame:
    """Every row of docs with score (0 to 1) and evidence, the three nearest examples.

    Texts without a term of the examples, null and empty ones included, score
    as toxic as such examples were.  Repeated rows score alike.  Columns of
    docs named score or evidence are replaced.
    """
    rows = docs.drop("score", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by MOST_EXAMPLES and TERMS
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(lambda b: _scores(b, text, shared), f"{columns}, score double, evidence array<struct<example: string, similarity: double, label: int>>")

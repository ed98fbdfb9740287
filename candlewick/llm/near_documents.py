"""Groups of near-duplicate documents from bottom-k sketches.

A document is the set of its word shingles.  One hash function orders all
shingles, and a sketch retains the k smallest of a set.  Inverted lists of the
retained values show which documents overlap; the bottom k of two sketches'
union estimate how much, and pairs that may be near are confirmed on their
whole sets.  Documents that share enough in small sketches get larger ones.

Two near documents share many retained values, so each needs lists only for
its rarest ones: lists that most of the corpus would enter stay short.  In each
list all documents are first compared with the one whose values are the most
widespread, usually the original of a group of copies.  Only documents that
this leaves in different components are then compared with each other, so a
group of near copies costs about one comparison per copy and loses no link
between components.  Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W
from candlewick.llm.components import components

#: Words in a shingle.
SHINGLE = 5
#: Hashes retained by the sketches of all documents, and how many of them two near documents share at least.  At the
#: least similarity of 0.75 they share 36 on average, and fewer than 20 once in 10**7 pairs.
RETAINED, SHARED = 48, 20
#: The same for the documents that the first sketches leave open.
FINE_RETAINED, FINE_SHARED = 512, 333
#: 64-bit numbers in a document's bitmap, in which each shingle sets one bit.
BITMAP = 16


def shingle_sets(block: W.Block) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    w = W.words(block, fold_case=True)
    first, codes = W.windows(w, SHINGLE)
    cuts = np.searchsorted(first, w.offsets)
    sets = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if a < b:
            sets.append(np.unique(codes[a:b]))
        else:
            own = w.codes[w.offsets[i] : w.offsets[i + 1]]
            sets.append(W.mix(np.array([np.sum(own * np.arange(3, 2 * len(own) + 3, 2, dtype=np.uint64)) + np.uint64(len(own))], np.uint64)) if len(own) else own)
    return sets


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets or [np.zeros(0, np.uint64)]).view(np.int64)))


def _bitmap(values: np.ndarray) -> np.ndarray:
    out = np.zeros(BITMAP, np.uint64)
    np.bitwise_or.at(out, (values >> np.uint64(6)) % np.uint64(BITMAP), np.uint64(1) << (values & np.uint64(63)))
    return out


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["id"].slice(block.first, block.texts()), _arrays([_bitmap(s) for s in shingle_sets(block)])], names=["id", "bits"])


def _sketches(batches: Iterator[pa.RecordBatch], retained: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch["text"]):
            sets = shingle_sets(block)
            marks = [[int(f(s)) if len(s) else 0 for s in sets] for f in (lambda s: np.sum(s).view(np.int64), lambda s: np.bitwise_xor.reduce(W.mix(s)).view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(block.first, block.texts()), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(m, pa.int64()) for m in marks), _arrays([s[:retained] for s in sets])],
                names=["id", "n", "sum", "xor", "sketch"],
            )


def _kept(batch: pa.RecordBatch, held: list[bool]) -> pa.RecordBatch:
    return batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sketches allow a similarity of ``least``."""
    for batch in batches:
        (a, cuts_a), (b, cuts_b) = ((batch[c].values.to_numpy().view(np.uint64), batch[c].offsets.to_numpy()) for c in ("of_a", "of_b"))
        yield _kept(batch, [_may_be_near(a[cuts_a[i] : cuts_a[i + 1]], b[cuts_b[i] : cuts_b[i + 1]], least) for i in range(batch.num_rows)])


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose whole texts are near; pairs that follow each other often share a text."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            sets, which = {}, []
            for c in ("of_a", "of_b"):
                texts = part[c].dictionary_encode()
                sets[c] = [s for block in W.blocks(texts.dictionary) for s in shingle_sets(block)]
                which.append([sets[c][i] for i in texts.indices.to_pylist()])
            held = []
            for a, b in zip(*which, strict=True):
                common = _common(a, b)
                held.append(100 * common >= percent * (len(a) + len(b) - common))
            yield _kept(part, held)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _may_be_near(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    union = np.union1d(a, b)
    if len(a) < FINE_RETAINED and len(b) < FINE_RETAINED:  # whole sets
        return _common(a, b) >= least * len(union)
    union = union[:FINE_RETAINED]
    return _common(a[a <= union[-1]], b[b <= union[-1]]) >= FINE_SHARED


def _inverted(sketches: DataFrame, retained: int, shared: int, percent: int) -> DataFrame:
    """Entries (id, n, spread, value, short) of the inverted lists in which any two near documents meet.

    Values are ordered by how many sketches retain them.  Of two documents that
    share at least ``shared`` values, one such value comes before the last
    ``shared`` - 1 of either.  The smaller of two near sets lies almost whole in the
    larger one, so the smaller one needs only the entries marked short.  spread grows with how common a document's values are.
    """
    entries = sketches.select("id", F.explode("sketch").alias("value"))
    lengths = entries.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    # Values in no other sketch come first in this order; they need no lists but count.
    common = entries.join(lengths, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("values"))
    small = F.col("n") * 100 <= percent * retained  # sketches of it and of all near it are whole sets
    # Larger sets share ``shared`` values, or as many as their size asks for if that is fewer.
    least = lambda needed: F.when(small, needed).otherwise(F.least(needed, F.lit(shared))).cast("int")
    needed = least(F.ceil(F.col("n") * percent / 100))
    within = least(F.ceil(F.col("n") * (2 * percent) / (100 + percent)))
    spread = F.struct(F.size("values") / F.least("n", F.lit(retained)), F.aggregate("values", F.lit(0).cast("long"), lambda s, v: s + v["length"]), -F.col("id"))
    return (
        common.join(sketches.select("id", "n"), "id")
        .withColumn("lists", F.size("values") - needed + 1).where("lists > 0")
        .select("id", "n", spread.alias("spread"), (F.size("values") - within + 1).alias("shorts"), F.posexplode(F.slice("values", F.lit(1), F.col("lists"))).alias("place", "v"))
        .select("id", "n", "spread", F.col("v.value").alias("value"), (F.col("place") < F.col("shorts")).alias("short"))
    )


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose whole shingle sets are near; sketches and texts have id and value."""

    def with_both(p: DataFrame, of: DataFrame) -> DataFrame:
        return p.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b")

    likely = with_both(pairs, sketches).mapInArrow(lambda b: _likely(b, percent / 100), "a long, b long").checkpoint()
    return with_both(likely, texts).mapInArrow(lambda b: _near(b, percent), "a long, b long").checkpoint()


def link(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row per row of docs: key, n_shingles, component_id and kept.

    Words are compared with A-Z as a-z.  Documents are linked if their sets'
    intersection is at least ``percent`` of the union.  component_id is the
    smallest key reachable over links, and kept marks the row with that key.
    Null, empty and wordless texts and rows without a key link with nothing.
    Keys are whole numbers; rows that repeat a key and text count as copies.
    Further columns are ignored.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    marked = "id long, n long, sum long, xor long, sketch array<long>"
    sketched = rows.mapInArrow(lambda b: _sketches(b, RETAINED), marked)
    whole = ["n", "sum", "xor"]
    distinct = sketched.where("n > 0 and id is not null").groupBy(*whole).agg(F.min(F.struct("id", "sketch")).alias("first")).select(*whole, "first.*").checkpoint()

    # Few documents share enough with any other; their texts are fetched once, for finer sketches and for the whole sets.
    candidates = _inverted(distinct, RETAINED, SHARED, percent).select("id").distinct()
    texts = rows.join(candidates, "id").dropDuplicates(["id"]).select("id", "text").checkpoint()
    fine = texts.mapInArrow(lambda b: _sketches(b, FINE_RETAINED), marked).select("id", "n", "sketch").checkpoint()
    listed = _inverted(fine, FINE_RETAINED, FINE_SHARED, percent).checkpoint()
    sketches = fine.select("id", "sketch")
    sizes = lambda a, b: (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)
    hubs = listed.groupBy("value").agg(F.max_by(F.struct("id", "n"), "spread").alias("hub"))
    to_hubs = listed.join(hubs, "value").where((F.col("id") != F.col("hub.id")) & sizes("n", "hub.n")).select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
    near_hubs = _confirmed(to_hubs, sketches, texts, percent)
    grouped = components(near_hubs)

    # What remains: documents of one list that are in different components.
    placed = listed.join(grouped, listed["id"] == grouped["node"], "left").select("value", "short", "id", "n", F.coalesce("component", "id").alias("group"))
    mixed = placed.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("value")
    bits = texts.mapInArrow(_bitmaps, "id long, bits array<long>")
    entries = placed.join(mixed, "value").checkpoint()
    own = entries.groupBy("id").agg(F.collect_list("value").alias("all"), F.collect_list(F.when(F.col("short"), F.col("value"))).alias("shorts"))
    rest = entries.join(bits, "id").join(own, "id").select("value", "short", "id", "n", "group", "all", "shorts", *[F.col("bits")[i].alias(f"bits{i}") for i in range(BITMAP)])
    smaller, larger = rest.where("short").alias("s"), rest.alias("l")
    order = F.struct("s.n", "s.id") < F.struct("l.n", "l.id")
    # Each bit that only the smaller set has proves a shingle that the larger one lacks; near sets lack few.
    lacking = sum((F.bit_count(F.col(f"s.bits{i}").bitwiseAND(F.bitwise_not(F.col(f"l.bits{i}")))) for i in range(BITMAP)), F.lit(0))
    allowed = F.col("s.n") * 100 - F.col("l.n") * percent
    # Copies share many lists; a pair is made in the first of them only.
    first = F.array_min(F.array_intersect("s.shorts", "l.all")) == F.col("s.value")
    across = smaller.join(larger, F.col("s.value") == F.col("l.value")).where(order & (F.col("s.group") != F.col("l.group")) & sizes("s.n", "l.n") & (lacking * (100 + percent) <= allowed) & first)
    rest = across.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct().join(to_hubs, ["a", "b"], "left_anti")
    joined = components(near_hubs.union(_confirmed(rest, sketches, texts, percent)))

    groups = distinct.select(*whole, "id").join(joined, F.col("id") == F.col("node"), "left").select(*whole, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    found = sketched.drop("sketch").join(groups, whole, "left")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))

"""Removal of passages that repeat across or within documents, by suffix automata.

A passage repeats if some window of ``least`` words also starts earlier.  Each
window is assigned to an anchor, the shingle with the smallest hash inside it,
so equal windows have equal anchors.  Consecutive windows with one anchor form
a context.  Contexts with equal words repeat as a whole and stand for each
other; an anchor with different contexts needs a closer look, because parts of
them may still be equal.  These contexts are the reference text.  It is dealt
into shards by anchor, so a shard has all that its contexts can match.  A suffix
automaton of each shard gives, for every word streamed past it, the longest
match that ends there, and spans of at least ``least`` words are removed.

The reference grows with the corpus, so no automaton goes to all tasks: each
is built where its contexts meet, and is dropped after its shard.  Anchors with
very many contexts are split further by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W

#: Words in an anchor, words in an automaton's shard at most, and contexts of one anchor that may share a shard.
ANCHOR, SHARD_WORDS, SHARD_CONTEXTS = 8, 60_000, 1000
#: Contexts that a task gathers before it looks for equal ones.
GATHERED = 1_000_000


class Automaton:
    """The suffix automaton of all sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.added = [-1], [0], 0

    def add(self, sequence: list[int]) -> None:
        self.added += 1
        last = 0
        for symbol in (-self.added, *sequence):  # a symbol of its own keeps sequences apart
            state, at = len(self.next), last
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = state
                at = self.link[at]
            if at >= 0:
                found = self.next[at][symbol]
                if self.length[found] == self.length[at] + 1:
                    self.link[state] = found
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[found]))
                    self.length.append(self.length[at] + 1)
                    self.link.append(self.link[found])
                    self.link[found] = self.link[state] = copy
                    while at >= 0 and self.next[at].get(symbol) == found:
                        self.next[at][symbol] = copy
                        at = self.link[at]
            last = state

    def matches(self, sequence: list[int]) -> list[int]:
        """For each place, the length of the longest match that ends there."""
        state, size, out = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            out.append(size)
        return out


def contexts(w: W.Words, least: int) -> dict[str, np.ndarray]:
    """Contexts of a block's texts: owner, anchor, a hash of the words, first window (a word of the block) and number of windows."""
    first, grams = W.windows(w, ANCHOR)
    at, _ = W.windows(w, least)
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("owner", "anchor", "context", "start", "windows")}
    place = np.searchsorted(first, at)
    best, where = grams[place], place.copy()
    for i in range(1, least - ANCHOR + 1):
        other = grams[place + i]
        lower = other < best
        best[lower], where[lower] = other[lower], place[lower] + i
    owner = np.searchsorted(w.offsets, at, "right") - 1
    new = np.append(True, (where[1:] != where[:-1]) | (owner[1:] != owner[:-1]))
    start, n = at[new], np.diff(np.append(np.flatnonzero(new), len(at)))
    prefix = W.sums(w.codes, W.WORD_BASE)
    context = W.mix(W.between(prefix, start, start + n + least - 1, W.WORD_BASE) + (n * 64 + first[where[new]] - start).astype(np.uint64))
    return {"owner": owner[new], "anchor": best[new].view(np.int64), "context": context.view(np.int64), "start": start, "windows": n}


_FOUND = ["id", "anchor", "context", "start", "windows", "again", "route"]


def _find(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Contexts of all texts; those equal to an earlier one that the same task has gathered are marked."""
    held: list[list[np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        ids, anchor, context, start, n = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        order = np.lexsort((start, ids, context, anchor))
        ids, anchor, context, start, n = (c[order] for c in (ids, anchor, context, start, n))
        equal = np.append(False, (anchor[1:] == anchor[:-1]) & (context[1:] == context[:-1]))
        # The first of each run of equal contexts, to tell a repeat from a repeated row.
        lead = np.maximum.accumulate(np.where(equal, 0, np.arange(len(ids))))
        same = equal & (ids == ids[lead]) & (start == start[lead])
        keep = ~same
        again = (equal & keep)[keep]
        ids, anchor, context, start, n = (c[keep] for c in (ids, anchor, context, start, n))
        route = np.where(again, W.mix((ids * 31 + start).view(np.uint64)).view(np.int64), anchor)  # repeats need not meet
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(anchor), pa.array(context), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(again), pa.array(route)], names=_FOUND)

    for batch in batches:
        ids = batch["id"].to_numpy(zero_copy_only=False).astype(np.int64)
        for block in W.blocks(batch["text"]):
            w = W.words(block)
            c = contexts(w, least)
            held.append([ids[block.first + c["owner"]], c["anchor"], c["context"], c["start"] - w.offsets[c["owner"]], c["windows"]])
            if sum(len(h[0]) for h in held) > GATHERED:
                yield flush()
    if held:
        yield flush()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From contexts sorted by anchor and words: repeats (again), and the first of each kind where an anchor has several."""
    lead, passed = None, False  # the last context that differed from the one before, and whether it was passed on
    for batch in batches:
        marked = batch["again"]
        yield batch.filter(marked).select(["id", "anchor", "start", "windows", "again"])
        ids, anchor, context, start, n = (batch.filter(pc.invert(marked))[c].to_numpy(zero_copy_only=False) for c in _FOUND[:5])
        if not len(ids):
            continue
        # The lead of earlier batches stands in front, so that every row has one.
        if lead:
            ids, anchor, context, start, n = (np.append(np.array([x], c.dtype), c) for x, c in zip(lead, (ids, anchor, context, start, n), strict=True))
        differs = np.append(True, (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1]))
        leads = np.flatnonzero(differs)
        own = leads[np.cumsum(differs) - 1]
        repeat = ~differs & ((ids != ids[own]) | (start != start[own]))
        same = anchor[leads][1:] == anchor[leads][:-1]
        partial = np.append(False, same) | np.append(same, False)
        if passed:
            partial[0] = False
        first = np.zeros(len(ids), bool)
        first[leads[partial]] = True
        last = leads[-1]
        passed = bool(first[last]) or passed and len(leads) == 1
        lead = tuple(c[last] for c in (ids, anchor, context, start, n))
        out = repeat | first
        yield pa.RecordBatch.from_arrays([*(pa.array(c[out]) for c in (ids, anchor, start, n)), pa.array(repeat[out])], names=["id", "anchor", "start", "windows", "again"])


def _reference(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The words of each wanted context; those of crowded anchors window by window."""
    kind = pa.schema([("id", pa.int64()), ("anchor", pa.int64()), ("part", pa.int64()), ("start", pa.int32()), ("words", pa.list_(pa.int64()))])
    for batch in batches:
        for block in W.blocks(batch["text"], 1 << 19):
            w = W.words(block)
            rows = []
            for i, wanted in enumerate(batch["wanted"].slice(block.first, block.texts()).to_pylist()):
                own, key = w.codes[w.offsets[i] : w.offsets[i + 1]].view(np.int64), batch["id"][block.first + i].as_py()
                for c in wanted:
                    step = 1 if c["parts"] > 1 else c["windows"]
                    for s in range(c["start"], c["start"] + c["windows"], step):
                        held = own[s : s + step + least - 1]
                        part = int(W.mix(np.array([np.sum(held.view(np.uint64) * np.arange(1, 2 * len(held), 2, dtype=np.uint64))]))[0] % np.uint64(c["parts"])) if step == 1 else 0
                        rows.append({"id": key, "anchor": c["anchor"], "part": part, "start": s, "words": held})
            yield pa.RecordBatch.from_pylist(rows, schema=kind)


def _match(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Windows that also start earlier, from contexts sorted by shard and then by place in the corpus."""
    automaton, shard, size = Automaton(), None, 0
    for batch in batches:
        out = []
        for key, anchor, part, start, held in zip(*(batch[c].to_pylist() for c in ("id", "anchor", "part", "start", "words")), strict=True):
            if (anchor, part) != shard:
                shard = (anchor, part)
                if size > SHARD_WORDS:
                    automaton, size = Automaton(), 0
            matched = automaton.matches(held)
            out += [{"id": key, "start": start + i - least + 1, "windows": 1} for i, n in enumerate(matched) if n >= least]
            if min(matched[least - 1 :]) < least:
                automaton.add(held)
                size += len(held)
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]))


def _remove(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch["text"]):
            w = W.words(block)
            change = np.zeros(len(w.starts) + 1, np.int64)
            lists = batch["removed"].slice(block.first, block.texts())
            runs = lists.flatten()
            if len(runs):
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                begin = np.repeat(w.offsets[:-1], counts) + runs.field("start").to_numpy()
                np.add.at(change, begin, 1)
                np.add.at(change, begin + runs.field("windows").to_numpy() + least - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            turns = np.flatnonzero(np.append(True, gone[1:] != gone[:-1])) if len(gone) else gone
            texts = []
            for i, (a, b) in enumerate(zip(w.offsets, w.offsets[1:], strict=False)):
                whole = block.data[block.offsets[i] : block.offsets[i + 1]]
                if gone[a:b].any():
                    cuts = [a, *turns[np.searchsorted(turns, a, "right") : np.searchsorted(turns, b)], b]
                    spans = [block.data[w.starts[x] : w.starts[y] if y < b else block.offsets[i + 1]] for x, y in zip(cuts, cuts[1:], strict=False) if not gone[x]]
                    texts.append(b"".join(x.tobytes() for x in spans).decode())
                else:
                    texts.append(whole.tobytes().decode())
            part = batch.slice(block.first, block.texts()).drop_columns(["id", "text", "removed"])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(w.offsets)), pa.array(W.per_text(gone, w.offsets)), pa.array(texts, pa.large_string()).cast(pa.string())], names=[*part.schema.names, "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 20) -> DataFrame:
    """Every row of docs with n_words, n_removed and kept_text, without its text.

    A word goes if a window of ``least`` words that covers it also starts
    earlier, in a document with a smaller key or before in the same one.  The
    words left keep the white space after them.  Windows are judged on the texts
    as given.  Null and empty texts have no words.  Keys are whole numbers;
    rows with a null key are kept whole and repeated rows are judged as one.
    Columns of docs named n_words, n_removed or kept_text are replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "n_words", "n_removed", "kept_text")]
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    found = texts.where("id is not null").mapInArrow(lambda b: _find(b, least), "id long, anchor long, context long, start int, windows int, again boolean, route long")
    met = found.repartition("route").sortWithinPartitions("anchor", "context", "id", "start").mapInArrow(_meet, "id long, anchor long, start int, windows int, again boolean").checkpoint()

    partial = met.where("not again")
    crowds = partial.groupBy("anchor").agg(F.count("*").alias("n"))
    parts = F.when(F.col("n") > SHARD_CONTEXTS, F.ceil(F.col("n") * least / SHARD_CONTEXTS)).otherwise(1).cast("long")
    wanted = partial.join(crowds, "anchor").groupBy("id").agg(F.collect_set(F.struct("anchor", "start", "windows", parts.alias("parts"))).alias("wanted"))
    reference = texts.join(wanted, "id").dropDuplicates(["id"]).select("id", "text", "wanted").mapInArrow(lambda b: _reference(b, least), "id long, anchor long, part long, start int, words array<long>")
    matched = reference.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "id", "start").mapInArrow(lambda b: _match(b, least), "id long, start int, windows int")

    removed = met.where("again").select("id", "start", "windows").unionByName(matched).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("removed"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in rest]).alias("row"), F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    joined = rows.join(removed, "id", "left")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(lambda b: _remove(b, least), f"row {kind}, n_words long, n_removed long, kept_text string").select("row.*", "n_words", "n_removed", "kept_text")

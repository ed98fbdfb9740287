"""Quality rules applied as a short-circuit cascade.

Every text gets exact counts of words, symbols, repeated lines and repeated
word windows.  The rules then run one after the other, and each sees only the
texts that all earlier ones let through.  A text is kept if no rule rejects
it, so their order changes the cost, never the result.  The order comes from a
bounded sample of texts: the rule that rejects most per second runs first.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W

#: Texts on which the rules' cost and rejections are measured; it affects speed only.
SAMPLE_TEXTS = 400

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"


def text_counts(block: W.Block) -> dict[str, np.ndarray]:
    """The base counts of each text of a block."""
    data, offsets = block.data, block.offsets
    w = W.words(block)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, w.starts, 1)
    np.add.at(inside, w.ends, -1)
    chars = (np.cumsum(inside)[:-1] > 0) & ((data & 0xC0) != 0x80)

    # Lines begin at a text's start and after each newline; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(block.texts()), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:] - 1, len(data))
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = offsets[owner[last] + 1]
    worded = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    n_lines = np.bincount(owner, minlength=block.texts())
    salt = W.mix(np.arange(1, block.texts() + 1, dtype=np.uint64))
    _, seen = np.unique(W.spans(block, starts, ends) ^ salt[owner], return_index=True)
    different = np.bincount(owner[seen], minlength=block.texts())

    first, codes = W.windows(w, 5)
    _, which, times = np.unique(codes ^ salt[w.owners()[first]], return_inverse=True, return_counts=True)
    again = first[times[which] > 1]
    covered = np.zeros(len(w.starts), bool)
    for i in range(5):
        covered[again + i] = True
    return {
        "n_words": np.diff(w.offsets),
        "word_chars": W.per_text(chars, offsets),
        "n_symbols": W.per_text(_SYMBOL[data], offsets),
        "n_dup_lines": n_lines - different,
        "n_repeat_words": W.per_text(covered, w.offsets),
        "n_lines": n_lines,
    }


def _loud(text: bytes, _: dict[str, int]) -> bool:
    """More than 20 capitals A-Z, and more of them than small letters a-z."""
    letters = np.frombuffer(text, np.uint8)
    capitals = np.count_nonzero((letters >= 65) & (letters <= 90))
    return capitals > 20 and capitals > np.count_nonzero((letters >= 97) & (letters <= 122))


def _one_word(text: bytes, counts: dict[str, int]) -> bool:
    """Most words stand next to a copy of themselves."""
    w = text.split()
    return 2 * sum(a == b for a, b in zip(w, w[1:], strict=False)) > counts["n_words"]


#: Rules by name; each says whether to reject a text, given its counts.
RULES: dict[str, Callable[[bytes, dict[str, int]], bool]] = {
    "symbols": lambda _, c: 10 * c["n_symbols"] > 3 * c["n_words"],
    "repeated lines": lambda _, c: 2 * c["n_dup_lines"] > c["n_lines"],
    "word length": lambda _, c: not 2 * c["n_words"] <= c["word_chars"] <= 20 * c["n_words"],
    "capitals": _loud,
    "adjacent repeats": _one_word,
    "compressible": lambda t, _: len(t) > 1000 and 10 * len(zlib.compress(t, 1)) < len(t),
}


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or over a fifth of them in repeated windows of five."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def _judge(batches: Iterator[pa.RecordBatch], key: str, text: str, order: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch[text]):
            counts = text_counts(block)
            failed = base_failed(counts)
            rejected = np.full(block.texts(), None, object)
            for i in np.flatnonzero(~failed):
                own = {k: int(v[i]) for k, v in counts.items()}
                content = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes()
                rejected[i] = next((r for r in order if RULES[r](content, own)), None)
            yield pa.RecordBatch.from_arrays(
                [batch[key].slice(block.first, block.texts()), *(pa.array(v, pa.int64()) for v in counts.values()), pa.array(failed), pa.array(rejected, pa.string())],
                names=[key, *counts, "base_failed", "rejected_by"],
            )


def _measure(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch[text]):
            counts = text_counts(block)
            each = [(block.data[a:b].tobytes(), {k: int(v[i]) for k, v in counts.items()}) for i, (a, b) in enumerate(zip(block.offsets, block.offsets[1:], strict=False))]
            for name, rule in RULES.items():
                began = time.perf_counter()
                hits = sum(rule(*x) for x in each)
                yield pa.RecordBatch.from_pylist([{"rule": name, "seconds": time.perf_counter() - began, "hits": hits}])


def rule_order(docs: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> list[str]:
    """Rule names by rejections per second on a sample, best first; one row per rule reaches the driver."""
    sample = docs.select(text).limit(sample_texts)
    measured = sample.mapInArrow(lambda b: _measure(b, text), "rule string, seconds double, hits long")
    rate = {r["rule"]: r["rate"] for r in measured.groupBy("rule").agg((F.sum("hits") / F.sum("seconds")).alias("rate")).collect()}
    return sorted(RULES, key=lambda r: -(rate.get(r) or 0))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """One row per row of docs: key, the base counts, base_failed, rejected_by (the rule, or null) and kept.

    Null and empty texts have no words and fail the base test.  Repeated rows
    and null keys are judged like any other; further columns are ignored.
    """
    order = rule_order(docs, text, sample_texts)
    kind = docs.schema[key].dataType.simpleString()
    judged = docs.select(key, text).mapInArrow(lambda b: _judge(b, key, text, order), f"`{key}` {kind}, {COUNTS}, base_failed boolean, rejected_by string")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())

"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of characters other than space and the control characters tab
to carriage return.  Hashes are 64-bit sums over bytes, so equal words, word
windows and lines have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled in blocks of about this many bytes to bound memory.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True

#: Bytes other than ASCII letters and digits and characters beyond ASCII.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n in 64-bit arithmetic."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n, 1 << 16) + 1, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[: n + 1]


def sums(values: np.ndarray, base: int) -> np.ndarray:
    """Prefix sums from which ``between`` takes the hash of any span of values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values))[:-1], out=out[1:])
    return out


def between(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the spans from starts up to ends, wherever they stand."""
    inverse = pow(base, -1, 1 << 64)
    return mix((prefix[ends] - prefix[starts]) * _power(inverse, len(prefix))[starts])


class Block(NamedTuple):
    """Some consecutive texts: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a block; ``offsets[i]`` is the first word of text i."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole texts; null counts as empty."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = min(n, max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(block: Block, fold_case: bool = False, separators: np.ndarray = _SPACE) -> Words:
    """Find and hash the words; with fold_case A-Z count as a-z.  separators marks the bytes between words."""
    data, offsets = block.data, block.offsets
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    stops[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = between(sums((_FOLDED if fold_case else _BYTE)[data], _BASE), starts, ends, _BASE)
    return Words(starts, ends, np.searchsorted(starts, offsets), codes)


def spans(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, such as lines."""
    return between(sums(_BYTE[block.data], _BASE), starts, ends, _BASE)


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of n consecutive words inside one text."""
    owner = w.owners()
    first = np.flatnonzero(owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :]) if len(owner) >= n else np.zeros(0, np.int64)
    return first, between(sums(w.codes, WORD_BASE), first, first + n, WORD_BASE)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags between consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])

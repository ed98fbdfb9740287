"""Token ids of whole texts by a byte-level BPE tokenizer file, cut into pieces of bounded length."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges; a token has the same ids alone as in its text.
_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Separators that only Python counts as white space; texts holding one are encoded in one go.
_ODD = re.compile("[\x1c-\x1f]")
#: Parts, and tokens within them, remembered by each worker.
REMEMBERED = 600_000


def _byte_names() -> dict[int, str]:
    """The visible character by which byte-level BPE names each byte: printable Latin-1 itself, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class _Numbers(dict):
    """Numbers as four little-endian bytes."""

    def __missing__(self, number: int) -> bytes:
        held = self[number] = number.to_bytes(4, "little")
        return held


class _Tokens(dict):
    """Ids, as little-endian 32-bit numbers, of what no merge crosses."""

    def __init__(self, model):
        super().__init__()
        self.model, self.names = model, _byte_names()
        self.numbers = _Numbers()

    def merged(self, token: str) -> bytes:
        """Ids of a token, which is not remembered."""
        named = token.encode().decode("latin-1").translate(self.names)
        return b"".join([self.numbers[t.id] for t in self.model.tokenize(named)])

    def __missing__(self, token: str) -> bytes:
        ids = self[token] = self.merged(token)
        return ids


class _Unsplit(LookupError):
    """A text cannot be split at every space."""


class _AfterSpace(dict):
    """Ids of what stands between two spaces, with the first of them."""

    def __init__(self, tokens: _Tokens):
        super().__init__()
        self.tokens = tokens

    def __missing__(self, part: str) -> bytes:
        if part.isalpha():  # one token; most parts are such words, so they are remembered here only
            ids = self[part] = self.tokens.merged(f" {part}")
        elif not part or part[0].isspace():  # spaces in a row can share a token
            raise _Unsplit
        else:
            ids = self[part] = b"".join(map(self.tokens.__getitem__, _TOKEN.findall(f" {part}")))
        return ids


class Encoder:
    """Encodes texts part by part, remembering the parts it has seen."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokens = _Tokens(self.tokenizer.model)
        self.after_space = _AfterSpace(self.tokens)

    def text(self, text: str) -> bytes:
        if any(s in text for s in self.special) or _ODD.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for seen in (self.after_space, self.tokens):
            if len(seen) > REMEMBERED:
                seen.clear()
        first, *parts = text.split(" ")
        start = map(self.tokens.__getitem__, _TOKEN.findall(first))
        try:
            return b"".join([*start, *map(self.after_space.__getitem__, parts)])
        except _Unsplit:
            return b"".join(map(self.tokens.__getitem__, _TOKEN.findall(text)))


_encoders: dict[str, Encoder] = {}


def _pieces(batches: Iterator[pa.RecordBatch], text: str, file: str, end: int, most: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoders.get(file) or _encoders.setdefault(file, Encoder(file))
    stop = np.array([end], "<u4").tobytes()
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            rows, piece, start, ids = [], [], [], []
            for row, content in enumerate(part[text]):
                own = encoder.text(content.as_py() or "") + stop
                cuts = [0, *range((len(own) // 4 - 1) % most + 1, len(own) // 4 + 1, most)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    piece.append(i)
                    start.append(a)
                    ids.append(own[4 * a : 4 * b])
            kept = part.drop_columns([text]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=[*kept.schema.names, "piece", "start", "length", "ids"],
            )


def pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2, most: int = 1024) -> DataFrame:
    """Token pieces of every row of docs: key, piece (from 0), start, length and ids.

    A document is the ids of its whole text and end_id.  One of more than
    ``most`` ids is cut into pieces of that length, of which only the first
    may be shorter.  Null counts as empty and gives end_id alone.  ids holds
    little-endian unsigned 32-bit numbers.  Repeated rows give repeated pieces.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(lambda b: _pieces(b, text, tokenizer_file, end_id, most), f"`{key}` {kind}, piece int, start long, length long, ids binary")

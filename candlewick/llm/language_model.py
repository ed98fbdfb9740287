"""Log-probabilities of texts under a log-bilinear neural language model.

Words belong to classes: each of the commonest words is a class of its own, and
all others are grouped by their last letters.  The words before a token are
looked up in one table per distance; the sum of their vectors, times the vector
of each class, scores which class comes next.  Training is noise-contrastive:
the model learns to tell real tokens from words drawn by frequency, which needs
no sum over all classes.  Scoring does sum over all classes, by one matrix
product for many tokens, so probabilities are normalised.  Within its class a
word counts by its frequency, and unseen words share what is taken off the
seen ones.

Every training text is learnt from once.  Tasks train on their own texts from
common parameters, which are then averaged, in a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W

#: Classes of one word, with the end of a text as the first, and groups of the other words.
COMMON, GROUPS = 192, 192
#: Preceding words that the model sees, and length of its vectors.
CONTEXT, SIZE = 4, 24
#: Tokens in a training step, noise words in it, and the learning rate of the first round; later ones take smaller steps.
STEP, NOISE, RATE = 4096, 32, 0.1
#: Tokens in a matrix product of all classes, which should fit a processor's cache.
ROWS = 1024
#: Times that the parameters of all tasks are averaged.
ROUNDS = 3
#: Words whose counts every task holds, at most, and slots of their table.  Counts of rarer words are joined.
HELD_WORDS, SLOTS = 1 << 18, 1 << 20
#: Stands for the end of a text; no word has this code.
END = np.uint64(0)


class Network(NamedTuple):
    """Vectors of context classes by distance, vectors of the classes that follow, and their biases."""

    contexts: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class Vocabulary(NamedTuple):
    """Counts of the training tokens.

    ``codes`` holds the commoner words by slot, with their classes, their counts
    and the logarithms of their shares in their classes.  ``totals`` has the
    tokens of each class and ``unseen`` the share of it that unseen words get.
    Each seen word gives up ``discount`` of its count for them.
    """

    codes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    totals: np.ndarray
    unseen: np.ndarray
    discount: float
    texts: int
    tokens: int
    words: int


class Model(NamedTuple):
    vocabulary: Vocabulary
    network: Network
    counts: DataFrame


def _groups(block: W.Block, w: W.Words) -> np.ndarray:
    """The group of each word, from its last two bytes with A-Z as a-z."""
    folded = block.data + 32 * ((block.data >= 65) & (block.data <= 90)).astype(np.uint8)
    before = np.where(w.ends - w.starts > 1, folded[w.ends - 2], 0)
    key = before.astype(np.uint64) * np.uint64(256) + folded[w.ends - 1]
    return (COMMON + W.mix(key) % np.uint64(GROUPS)).astype(np.int16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch["text"]):
            w = W.words(block, fold_case=True)
            code, first, n = np.unique(w.codes, return_index=True, return_counts=True)
            group = _groups(block, W.Words(w.starts[first], w.ends[first], w.offsets, code))
            columns = np.append(code, END).view(np.int64), np.append(group, np.int16(0)), np.append(n, block.texts())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "class", "n"])


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(40)).astype(np.int64) % SLOTS


def vocabulary_of(common: pd.DataFrame, groups: pd.DataFrame) -> Vocabulary:
    """From the commonest words (word, class, n) and all words' sums by group (class, n, words, once, twice)."""
    common = common[common["word"] != int(END)].sort_values(["n", "word"], ascending=[False, True])
    code, group, n = common["word"].to_numpy(np.int64).view(np.uint64), common["class"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    first = np.sort(np.unique(_slot(code), return_index=True)[1])  # of words that share a slot the commonest stays
    code, group, n = code[first], group[first], n[first]

    totals, words = np.zeros(COMMON + GROUPS), np.zeros(COMMON + GROUPS)
    totals[groups["class"]], words[groups["class"]] = groups["n"], groups["words"]
    texts, tokens, distinct = int(totals[0]), int(totals.sum()), int(words.sum())
    own = slice(0, COMMON - 1)
    np.subtract.at(totals, group[own], n[own])
    np.subtract.at(words, group[own], 1)
    group[own] = np.arange(1, len(group[own]) + 1)
    totals[group[own]], words[0] = n[own], 0

    once, twice = groups["once"].sum(), groups["twice"].sum()
    discount = float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))
    unseen = np.where(words > 0, discount * words / np.maximum(totals, 1), 1.0)
    shares = np.where(words[group] > 0, (n - discount) / np.maximum(totals[group], 1), 1.0)
    table = [np.zeros(SLOTS, t) for t in (np.uint64, np.int16, np.int64, np.float32)]
    for column, values in zip(table, (code, group, n, np.log10(shares)), strict=True):
        column[_slot(code)] = values
    return Vocabulary(*table, totals, unseen, discount, texts, tokens, distinct)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect as many of the commonest words as HELD_WORDS allows, and the sums of all."""
    size = F.floor(F.log2("n") * 4).cast("int")
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    fitting = [r["size"] for r, held in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if held <= HELD_WORDS]
    common = counts.where(size >= fitting[-1]) if fitting else counts.limit(0)
    sums = F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    return vocabulary_of(common.toPandas(), counts.groupBy("class").agg(*sums).toPandas())


class Stream(NamedTuple):
    """Classes of the tokens of some texts, with CONTEXT ends before each text; ``real`` marks the tokens."""

    classes: np.ndarray
    real: np.ndarray


def _stream(block: W.Block, w: W.Words, slot: np.ndarray, held: np.ndarray, vocabulary: Vocabulary) -> Stream:
    classes = np.where(held, vocabulary.classes[slot], _groups(block, w))
    shift = np.arange(block.texts()) * (CONTEXT + 1) + CONTEXT
    stream = np.zeros(len(classes) + block.texts() * (CONTEXT + 1), np.int16)
    real = np.zeros(len(stream), bool)
    at = np.arange(len(classes)) + shift[w.owners()]
    stream[at], real[at], real[w.offsets[1:] + shift] = classes, True, True
    return Stream(stream, real)


def _looked_up(w: W.Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    slot = _slot(w.codes)
    return slot, (vocabulary.codes[slot] == w.codes) & (vocabulary.counts[slot] > 0)


def hidden(network: Network, classes: np.ndarray) -> np.ndarray:
    """What the preceding classes predict at each place from CONTEXT on."""
    n = len(classes) - CONTEXT
    total = np.take(network.contexts[0], classes[CONTEXT - 1 : CONTEXT - 1 + n], 0)
    for i in range(1, CONTEXT):
        total += np.take(network.contexts[i], classes[CONTEXT - 1 - i : CONTEXT - 1 - i + n], 0)
    return total


def log_probabilities(network: Network, classes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each class from place CONTEXT on, given those before."""
    outputs, ones, found = np.column_stack([network.outputs, network.bias]).T.copy(), np.ones(len(network.bias), np.float32), []
    for first in range(CONTEXT, len(classes), ROWS):
        part = classes[first - CONTEXT : first + ROWS]
        h = hidden(network, part)
        scores = np.column_stack([h, np.ones(len(h), np.float32)]) @ outputs
        np.clip(scores, -80, 80, out=scores)  # the exponentials stay finite
        own = scores[np.arange(len(h)), part[CONTEXT:]]
        found.append(own - np.log(np.exp(scores, out=scores) @ ones))
    return np.concatenate(found)


def untrained(totals: np.ndarray) -> Network:
    """A network that predicts every class by its frequency."""
    rng, n = np.random.default_rng(0), len(totals)
    draw = lambda *shape: rng.normal(scale=0.1, size=shape).astype(np.float32)
    return Network(draw(CONTEXT, n, SIZE), draw(n, SIZE), np.log((totals + 0.5) / (totals + 0.5).sum()).astype(np.float32))


class Trainer:
    """Noise-contrastive training by gradient steps whose size falls as a parameter moves."""

    def __init__(self, network: Network, totals: np.ndarray, rate: float = RATE) -> None:
        self.rate, self.network = rate, Network(*(x.copy() for x in network))
        self.squares = [np.full(x.shape, 0.1, np.float32) for x in network]
        share = (totals + 0.5) / (totals + 0.5).sum()
        self.rng, self.share = np.random.default_rng(1), share
        self.noise_log = np.log(NOISE * share).astype(np.float32)

    def learn(self, stream: Stream) -> None:
        for first in range(CONTEXT, len(stream.classes), STEP):
            self._step(stream.classes[first - CONTEXT : first + STEP], stream.real[first : first + STEP])

    def _step(self, classes: np.ndarray, real: np.ndarray) -> None:
        contexts, outputs, bias = self.network
        h, target = hidden(self.network, classes), classes[CONTEXT:]
        noise = self.rng.choice(len(bias), NOISE, p=self.share)
        data = np.einsum("ij,ij->i", h, outputs[target]) + bias[target] - self.noise_log[target]
        drawn = h @ outputs[noise].T + (bias - self.noise_log)[noise]
        # Probability that a token was taken for noise, and a noise word for a token.
        wrong = real / (1 + np.exp(np.clip(data, -30, 30)))
        taken = np.exp(np.clip(drawn, -30, 30, out=drawn), out=drawn)
        taken /= 1 + taken
        taken *= real[:, None]
        slope = wrong[:, None] * outputs[target] - taken @ outputs[noise]

        # Sums over all places of each class: one order of the places serves every distance.
        order = np.argsort(classes, kind="stable")
        found = classes[order]

        def by_class(values: np.ndarray, distance: int) -> np.ndarray:
            """Sum the values at places that stand ``distance`` after each class."""
            at = order + distance - CONTEXT
            inside = (at >= 0) & (at < len(values))
            own = found[inside]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            total = np.zeros((len(bias), *values.shape[1:]), np.float32)
            total[own[starts]] = np.add.reduceat(values[at[inside]], starts)
            return total

        up = by_class(np.column_stack([wrong[:, None] * h, wrong]).astype(np.float32), 0)
        np.subtract.at(up, noise, np.column_stack([taken.T @ h, taken.sum(0)]).astype(np.float32))
        steps = [np.stack([by_class(slope, i + 1) for i in range(CONTEXT)]), up[:, :-1], up[:, -1]]
        for value, square, step in zip(self.network, self.squares, steps, strict=True):
            step /= max(1.0, np.sqrt(STEP))
            square += step * step
            value += self.rate * step / np.sqrt(square)


def _train(batches: Iterator[pa.RecordBatch], vocabulary, network: Network, rate: float) -> Iterator[pa.RecordBatch]:
    """Train on one task's texts; returns the parameters times the number of tokens, and that number."""
    known = vocabulary.value
    trainer, tokens = Trainer(network, known.totals, rate), 0
    for batch in batches:
        for block in W.blocks(batch["text"]):
            w = W.words(block, fold_case=True)
            stream = _stream(block, w, *_looked_up(w, known), known)
            trainer.learn(stream)
            tokens += int(stream.real.sum())
    if tokens:
        values = np.concatenate([x.ravel() for x in trainer.network]).astype(float) * tokens
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(values), dtype=np.int32)), pa.array(np.append(float(tokens), values))], names=["place", "value"])


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Learn from all texts of docs, each once; null counts as empty.

    Repeated rows count repeatedly.  What a task learns depends on how rows are
    dealt, so other partitions give slightly other parameters.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text"))
    found = rows.mapInArrow(_count, "word long, class short, n long")
    counts = found.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")).checkpoint()
    vocabulary = _vocabulary(counts)
    network, shared = untrained(vocabulary.totals), docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by SLOTS
    for i in range(ROUNDS):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i)
        trained = part.mapInArrow(lambda b, n=network, rate=RATE / (i + 1): _train(b, shared, n, rate), "place int, value double")
        sums = trained.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
        if len(sums):
            cuts = np.cumsum([x.size for x in network])[:-1]
            network = Network(*(v.reshape(x.shape).astype(np.float32) for v, x in zip(np.split(sums[1:] / sums[0], cuts), network, strict=True)))
    return Model(vocabulary, network, counts)


def _rare(block: W.Block, w: W.Words, held: np.ndarray) -> pa.Array:
    """The words of each text whose counts aren't at hand, each once with its number of occurrences."""
    at, owner = np.flatnonzero(~held), w.owners()[~held]
    order = np.lexsort((w.codes[at], owner))
    at, owner = at[order], owner[order]
    first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | np.append(True, np.diff(w.codes[at]) != 0)[: len(at)])
    n, at = np.diff(np.append(first, len(at))), at[first]
    groups = _groups(block, W.Words(w.starts[at], w.ends[at], w.offsets, w.codes))
    columns = w.codes[at].view(np.int64), groups, n.astype(np.int32)
    cuts = np.searchsorted(owner[first], np.arange(block.texts() + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["word", "class", "times"]))


def _score(batches: Iterator[pa.RecordBatch], text: str, vocabulary, network: Network) -> Iterator[pa.RecordBatch]:
    """Add what each text scores without its rare words, and these."""
    known: Vocabulary = vocabulary.value
    for batch in batches:
        for block in W.blocks(batch[text]):
            w = W.words(block, fold_case=True)
            slot, held = _looked_up(w, known)
            stream = _stream(block, w, slot, held, known)
            logs = np.where(stream.real[CONTEXT:], log_probabilities(network, stream.classes), 0) / np.log(10)
            ends = w.offsets + np.arange(block.texts() + 1) * (CONTEXT + 1) - CONTEXT
            sums = lambda values, cuts: np.diff(np.append(0, np.cumsum(values, dtype=float))[cuts])
            score = sums(logs, np.maximum(ends, 0)) + sums(np.where(held, known.shares[slot], 0), w.offsets)
            counted = sums(np.where(held, np.log10(known.counts[slot] + 1.0), 0), w.offsets) + np.log10(known.texts + 1.0)
            numbers = np.diff(w.offsets) + 1, W.per_text(held, w.offsets) + (known.texts > 0), counted, score
            part = batch.slice(block.first, block.texts())
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, numbers), _rare(block, w, held)], names=[*part.schema.names, "n_tokens", "n_known", "base_score", "score", "_rare"])


ADDED = ["n_tokens", "n_known", "base_score", "score"]


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row of docs with n_tokens, n_known, base_score and score.

    Tokens are the words, with A-Z as a-z, and one end; null texts have only the
    end.  n_known counts the tokens that occur in the training texts.  score is
    the decimal logarithm of the text's probability under the model, and
    base_score the same where each token counts by its frequency alone, plus one.
    Repeated rows score alike.  Columns of docs with these names are replaced.
    """
    known, network, rows = model.vocabulary, model.network, docs.drop(*ADDED)
    shared = docs.sparkSession.sparkContext.broadcast(known)  # bounded by SLOTS
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    found = rows.mapInArrow(lambda b: _score(b, text, shared, network), f"{columns}, n_tokens long, n_known long, base_score double, score double, _rare array<struct<word: long, class: short, times: int>>")
    found = found.withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    classes = docs.sparkSession.createDataFrame([(i, float(t), float(u)) for i, (t, u) in enumerate(zip(known.totals, known.unseen, strict=True))], "class short, total double, unseen double")
    rare = found.select("_row", F.inline("_rare")).join(model.counts.select("word", "n"), "word", "left").join(F.broadcast(classes), "class")
    share = F.when(F.col("n") > 0, (F.col("n") - known.discount) / F.col("total")).otherwise(F.col("unseen"))
    sums = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("_counted"),
        F.sum(F.col("times") * F.log10(share)).alias("_shares"),
    )
    more = {"n_known": "_known", "base_score": "_counted", "score": "_shares"}
    whole = found.join(sums, "_row", "left").withColumns({c: F.col(c) + F.coalesce(x, F.lit(0)) for c, x in more.items()})
    return whole.withColumn("base_score", F.col("base_score") - F.col("n_tokens") * F.log10(F.lit(float(known.tokens + known.words + 1)))).select(*rows.columns, *ADDED)

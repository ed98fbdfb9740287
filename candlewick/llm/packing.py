"""Packing of pieces into sequences by a grouping genetic algorithm that starts from best fit.

Pieces are dealt into buckets of some thousands.  Several islands evolve
packings of each bucket: a child takes a full sequence from one parent, drops
the other parent's sequences that hold the same pieces and some that have room,
and packs the pieces left over anew.  An island goes on until no packing can
need fewer sequences or its children stop getting better.  Between epochs the
best packing of each island moves to the next island of its bucket; the packing
with the fewest sequences wins in the end.  A bucket's lengths are all that an
island needs, and buckets do not depend on each other.
"""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from operator import mul

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces in a bucket, islands to each bucket, and epochs between which elites move.
BUCKET_PIECES, ISLANDS, EPOCHS = 16384, 2, 2
#: Packings that an island keeps, and children without a better packing after which its epoch ends.
POPULATION, PATIENCE = 3, 400
#: Sequences looked at for each child; those with room are opened.
OPENED = 30

Packing = list[list[int]]


def _best_fit(packed: Packing, loose: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put each loose piece, longest first, into the fullest sequence that has room."""
    room: dict[int, list[list[int]]] = {}
    open_rooms = 0  # bit r is set while a sequence with room r exists
    for s in packed:
        free = capacity - sum(lengths[i] for i in s)
        room.setdefault(free, []).append(s)
        open_rooms |= 1 << free
    for i in sorted(loose, key=lambda i: -lengths[i]):
        need = lengths[i]
        fitting = open_rooms >> need
        if need and fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            s = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
        else:
            free, s = capacity, []
            packed.append(s)
        s.append(i)
        room.setdefault(free - need, []).append(s)
        open_rooms |= 1 << (free - need)
    return packed


def _fill_up(loose: list[int], lengths: list[int], capacity: int) -> Packing:
    """New sequences for the loose pieces, longest first: each takes the longest piece left and those others that fill it best."""
    packed, loose, order = [], loose[:], lambda i: -lengths[i]
    while loose:
        room = capacity - lengths[loose[0]]
        sums, places, within = [1], [], (2 << room) - 1  # bit n of sums[k] is set if some pieces at the first k places are n long together
        at = bisect_left(loose, -room, 1, key=order)
        while at < len(loose) and not sums[-1] >> room:
            n = lengths[loose[at]]
            more = (sums[-1] | sums[-1] << n) & within
            if more == sums[-1]:  # nor would another piece of this length add a sum
                at = bisect_right(loose, -n, at, key=order)
                continue
            sums.append(more)
            places.append(at)
            at += 1
        held, n = [loose[0]], sums[-1].bit_length() - 1
        for k in range(len(places) - 1, -1, -1):
            if not sums[k] >> n & 1:
                held.append(loose.pop(places[k]))
                n -= lengths[held[-1]]
        packed.append(held)
        del loose[0]
    return packed


class _Parent:
    """A packing with the fill of each sequence and the sequence of each piece."""

    def __init__(self, packed: Packing, lengths: list[int]):
        self.held, self.lengths = packed, lengths
        self.fills = [self.fill(s) for s in packed]
        self.place = [0] * len(lengths)
        for k, s in enumerate(packed):
            for i in s:
                self.place[i] = k
        self.emptiest = self.fills.index(min(self.fills))

    def fill(self, sequence: list[int]) -> int:
        return sum([self.lengths[i] for i in sequence])

    def put(self, k: int, sequence: list[int], fill: int) -> None:
        self.held[k], self.fills[k] = sequence, fill
        for i in sequence:
            self.place[i] = k

    def improve(self, father: _Parent, capacity: int, rng: random.Random) -> bool:
        """Make a child with a full sequence of the father; it takes this packing's place unless it is worse.

        Pieces that lose their place are packed anew.  True if the child is better.
        """
        given = rng.randrange(len(father.held))
        good = [father.held[given]] if father.fills[given] == capacity else []
        taken = {i for s in good for i in s}
        # The emptiest sequence and some others are opened as well, so that their pieces can move.
        some = rng.choices(range(len(self.held)), k=OPENED)
        opened = list({self.emptiest, *some[:4], *[k for k in some if self.fills[k] < capacity], *[self.place[i] for i in taken]})
        loose = sorted([i for k in opened for i in self.held[k] if i not in taken], key=lambda i: -self.lengths[i])
        new = good + _fill_up(loose, self.lengths, capacity)
        fills = [self.fill(s) for s in new]
        # Fewer sequences first; then the more uneven filling, which leaves larger gaps to use.
        gain = len(opened) - len(new), sum(map(mul, fills, fills)) - sum([self.fills[k] ** 2 for k in opened])
        if gain < (0, 0):
            return False
        opened.sort()
        while len(opened) > len(new):
            k, last = opened.pop(), len(self.held) - 1
            if k < last:
                self.put(k, self.held[last], self.fills[last])
            self.held.pop()
            self.fills.pop()
        for k, s, n in zip(opened, new, fills, strict=True):
            self.put(k, s, n)
        self.emptiest = min(opened, key=self.fills.__getitem__)
        return gain > (0, 0)

    def cost(self) -> tuple[int, int]:
        return len(self.held), -sum(map(mul, self.fills, self.fills))


def fewest(lengths: list[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces longer than half a sequence never meet.  For any length k, pieces
    from k to half a sequence only fit beside those that leave k or more free.
    """
    ordered = sorted(lengths)
    before = [0, *accumulate(ordered)]
    half = bisect_right(ordered, capacity // 2)
    best = 0
    for k in {0, *ordered[:half]}:
        low, high = bisect_left(ordered, k), max(half, bisect_right(ordered, capacity - k))
        free = (high - half) * capacity - (before[high] - before[half])
        best = max(best, len(ordered) - half + max(0, -(-(before[half] - before[low] - free) // capacity)))
    return best


def evolve(lengths: list[int], capacity: int, seed: int, known: list[Packing], patience: int = PATIENCE) -> Packing:
    """The best packing that one island finds, starting from the known ones.

    It ends with the fewest sequences that the lengths allow, or when so many
    children in a row are no better than their mothers.
    """
    alone = [[i] for i, n in enumerate(lengths) if n in (0, capacity)]
    every = sorted([i for i, n in enumerate(lengths) if 0 < n < capacity], key=lambda i: -lengths[i])
    least = fewest([lengths[i] for i in every], capacity)
    population = [[s for s in p if 0 < lengths[s[0]] < capacity] for p in known] or [_best_fit([], every, lengths, capacity)]
    if len(population[0]) > least and not known:
        population.append(_fill_up(every, lengths, capacity))
    best = min(population, key=len)
    if len(best) == least:
        return best + alone
    rng = random.Random(seed)
    while len(population) < POPULATION:  # rougher starts: some pieces placed in random order
        few = rng.sample(every, len(every) // 4)
        population.append(_best_fit(_best_fit([], few, lengths, capacity), sorted(set(every).difference(few)), lengths, capacity))
    parents, idle = [_Parent(p, lengths) for p in population], 0
    while idle < patience:
        mother, father = rng.sample(parents, 2)
        idle = 0 if mother.improve(father, capacity, rng) else idle + 1
        if len(mother.held) == least:
            return mother.held + alone
    return min(parents, key=_Parent.cost).held + alone


def _epoch(frames: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for lengths, known, seed in zip(frame["lengths"], frame["known"], frame["seed"], strict=True):
            packings = []
            for places in known if known is not None else ():
                packing: Packing = [[] for _ in range(max(places) + 1)]
                for i, s in enumerate(places):
                    packing[s].append(i)
                packings.append(packing)
            best = evolve([int(x) for x in lengths], capacity, int(seed), packings)
            places, offsets = [0] * len(lengths), [0] * len(lengths)
            for s, held in enumerate(best):
                at = 0
                for i in held:
                    places[i], offsets[i] = s, at
                    at += int(lengths[i])
            out.append((places, offsets, len(best)))
        yield frame[["bucket", "island"]].assign(**{c: [x[i] for x in out] for i, c in enumerate(("places", "offsets", "sequences"))})


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Every row of pieces with sequence_id and offset, its place in that sequence.

    pieces needs length, from 0 to capacity, and is read several times, so
    give it as a stored table.  Sequences have no gaps.  Pieces of full length
    and of none have a sequence to themselves.  Repeated rows are packed as often as they
    occur.  Columns of pieces named sequence_id or offset are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")
    buckets = max(1, rows.count() // BUCKET_PIECES)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    # Dealt by turns, so that copies of one row spread over all buckets.
    dealt = rows.select(F.pmod(F.monotonically_increasing_id(), F.lit(buckets)).alias("bucket"), row)
    held = dealt.groupBy("bucket").agg(F.collect_list("row").alias("rows")).checkpoint()
    lengths = held.select("bucket", F.transform("rows", lambda r: r["length"].cast("int")).alias("lengths"))
    islands = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))

    elites = None
    for epoch in range(EPOCHS):
        seeded = islands.withColumn("seed", F.hash("bucket", "island", F.lit(epoch)))
        if elites is None:
            start = seeded.withColumn("known", F.lit(None).cast("array<array<int>>"))
        else:
            moved = elites.select("bucket", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island"), "places")
            start = seeded.join(moved.groupBy("bucket", "island").agg(F.collect_list("places").alias("known")), ["bucket", "island"])
        elites = start.repartition(buckets * ISLANDS, "bucket", "island").mapInPandas(lambda f: _epoch(f, capacity), "bucket long, island int, places array<int>, offsets array<int>, sequences int").checkpoint()

    best = elites.groupBy("bucket").agg(F.min_by(F.struct("places", "offsets"), F.struct("sequences", "island")).alias("best"))
    placed = held.join(best, "bucket").select("bucket", F.inline(F.arrays_zip("rows", F.col("best.places").alias("place"), F.col("best.offsets").alias("at"))))
    return placed.select("rows.*", (F.col("bucket") * (1 << 32) + F.col("place")).alias("sequence_id"), F.col("at").cast("long").alias("offset"))

"""Candle file reconciliation on small, hand-made file sets."""

from __future__ import annotations

import random

from candlewick.sources import candle_lines
from candlewick.sources.candle_lines import candle_diff, golden_file_check, golden_run_verdict, parse_candle_lines

SCHEMA = "run_id bigint, set_name string, file_name string, line_no int, line string"

# Made-up candle file lines: run 1 differs in several ways, run 2 is identical,
# run 3 has no actual files, run 4 only reorders lines.
ROWS = [
    (1, "expected", "A.csv", 1, "A,20230109100000000,1.0,2.0,0.5,1.5"),
    (1, "expected", "A.csv", 2, "A,20230109100500000,1.5,1.5,1.5,1.5"),
    (1, "expected", "A.csv", 3, "A,20230109101000000,2.0,2.0,2.0,2.0"),
    (1, "actual", "A.csv", 1, "A, 20230109100000000,1.0,2.0,0.5,1.5\r"),
    (1, "actual", "A.csv", 2, "A,20230109100500000,1.5,1.6,1.5,1.5"),
    (1, "actual", "A.csv", 3, "A,20230109102000000,3.0,3.0,3.0,3.0"),
    (1, "actual", "A.csv", 4, "A,20230109102000000,3.0,3.0,3.0,3.0"),
    (1, "expected", "B.csv", 1, "B,20230109100000000,,1.0,1.0,1.0"),
    (1, "actual", "C.csv", 1, "C\t,20230109100000000,1.0,1.0,1.0,1.0"),
    (1, "actual", "C.csv", 2, "   "),
    (2, "expected", "A.csv", 1, "A,20230109100000000,1.0,1.0,1.0,1.0"),
    (2, "actual", "A.csv", 1, "A,20230109100000000,1.0,1.0,1.0,1.0"),
    (3, "expected", "A.csv", 1, "A,20230109100000000,1.0,1.0,1.0,1.0"),
    (4, "expected", "A.csv", 1, "A,1,1.0,1.0,1.0,1.0"),
    (4, "expected", "A.csv", 2, "A,2,1.0,1.0,1.0,1.0"),
    (4, "actual", "A.csv", 1, "A,2,1.0,1.0,1.0,1.0"),
    (4, "actual", "A.csv", 2, "A,1,1.0,1.0,1.0,1.0"),
    (4, "actual", "A.csv", 3, "nocomma"),
    (5, "expected", "G.csv", 1, "G,1,1.0,1.0,1.0,1.0"),
    (5, "expected", "G.csv", 2, "G,2,1.0,1.0,1.0,1.0"),
    (5, "actual", "G.csv", 10, "G,1,1.0,1.0,1.0,1.0"),
    (5, "actual", "G.csv", 30, "G,2,1.0,1.0,1.0,1.0"),
]


def test_candle_diff(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r.run_id, r.symbol, r.moment, r.status) for r in candle_diff(df).collect())
    assert got == sorted([
        (1, "A", "20230109100500000", "changed"),
        (1, "A", "20230109101000000", "missing"),
        (1, "A", "20230109102000000", "extra"),
        (1, "B", "20230109100000000", "missing"),
        (1, "C", "20230109100000000", "extra"),
        (3, "A", "20230109100000000", "missing"),
        (4, "nocomma", None, "extra"),
    ])


def test_golden_files_and_runs(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files = sorted(tuple(r) for r in golden_file_check(df).collect())
    assert files == [(1, "A.csv", "differ"), (1, "B.csv", "missing"), (1, "C.csv", "extra"),
                     (2, "A.csv", "same"), (3, "A.csv", "missing"), (4, "A.csv", "differ"),
                     (5, "G.csv", "same")]
    runs = sorted(tuple(r) for r in golden_run_verdict(df).collect())
    assert runs == [(1, 3, 0, False), (2, 1, 1, True), (3, 1, 0, False), (4, 1, 0, False), (5, 1, 1, True)]


def test_golden_files_of_many_blocks(spark, monkeypatch):
    """Made-up files whose numbers have gaps, start anywhere and are missing at times."""
    monkeypatch.setattr(candle_lines, "BLOCK_LINES", 7)
    rng, rows, want = random.Random(1), [], {}
    for i in range(40):
        texts = [rng.choice(["A,1", "B,2", "", "C, 3"]) for _ in range(rng.randint(1, 60))]
        other = list(texts)
        if i % 3 == 1:
            other.insert(rng.randrange(len(other)), "new")
        elif i % 3 == 2:
            other[rng.randrange(len(other))] = "new"
        name = None if i == 0 else f"{i}.csv"
        want[name] = "same" if i % 3 == 0 else "differ"
        for kind, held in (("expected", texts), ("actual", other)):
            numbers = sorted(rng.sample(range(1, 300), len(held)))
            rows += [(1, kind, name, None if at == 0 and i % 2 else n, line) for at, (n, line) in enumerate(zip(numbers, held, strict=True))]
    rng.shuffle(rows)
    got = golden_file_check(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.file_name: r.verdict for r in got} == want and len(got) == len(want)


def test_parse_lines(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rows = {(r.run_id, r.set_name, r.file_name, r.line_no): r for r in parse_candle_lines(df).collect()}
    assert (1, "actual", "C.csv", 2) not in rows
    b = rows[(1, "expected", "B.csv", 1)]
    assert b.open is None and float(b.high) == 1.0
    n = rows[(4, "actual", "A.csv", 3)]
    assert n.symbol == "nocomma" and n.moment is None and n.close is None

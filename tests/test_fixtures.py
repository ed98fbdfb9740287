"""Hand-derived cases: boundaries, ties, rounding and NULLs through the whole job."""

from __future__ import annotations

from pathlib import Path

import pytest

from candlewick.functions.spec import CandleSpec, SpecError
from candlewick.plans import job
from candlewick.sources import sinks
from tests.helpers import write_text

HEADER = "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION\n"

# Made-up trades: every row priced 999 must be filtered out.
CLEAN = HEADER + """AAA,F,20110111095959999,1,999.0000,1,10,B
AAA,F,20110111100000000,3,10.0499,1,10,B
AAA,F,20110111100000000,2,10.2500,1,10,S
AAA,F,20110111100459999,5,9.9400,1,10,B
AAA,F,20110111100459999,4,10.1500,1,10,S
AAA,F,20110111100500000,6,11.0000,1,10,B
AAA,F,20110111175959999,7,99.9500,1,10,B
AAA,F,20110111180000000,8,999.0000,1,10,B
AAA,F,20110112030000000,9,999.0000,1,10,B
BBB,F,20110112100100000,11,-0.2500,1,10,S
BBB,F,20110112100200000,10,0.2500,1,10,B
BBB,F,20110113100000000,12,999.0000,1,10,B
BBB,F,20110110100000000,13,999.0000,1,10,B
"""

# Made-up dirty trades: a bad price, a bad time, padding, a NULL symbol and id.
DIRTY = HEADER + """CCC,F,20110111100000000,1,oops,1,10,B
CCC,F,20110111100100000,2,5.0000,1,10,B
CCC,F,not-a-time,3,999.0000,1,10,B
 DDD,F,20110111100000000,4,1.0000,1,10,B
DDD,F,20110111100100000,5,2.0000,1,10,B
,F,20110111100000000,6,7.0000,1,10,B
EEE,F,20110111100000000,7,3.0000,1,10,B
EEE,F,20110111100000000,,4.0000,1,10,B
"""


def _run(spark, tmp_dir, text, width, **kw):
    src = Path(tmp_dir) / "in"
    write_text(src / "trades.csv", text)
    out = str(Path(tmp_dir) / "out")
    job.run_csv(spark, str(src), out, CandleSpec.of(width, "20110111", "20110113", "1000", "1800"), **kw)
    rows = sinks.read_candle_files(spark, out).collect()
    return sorted(",".join("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("width,expected", [
    (300000, ["AAA,20110111100000000,10.3,10.3,9.9,9.9",
              "AAA,20110111100500000,11.0,11.0,11.0,11.0",
              "AAA,20110111175500000,100.0,100.0,100.0,100.0",
              "BBB,20110112100000000,-0.3,0.3,-0.3,0.3"]),
    (420000, ["AAA,20110111095500000,10.3,10.3,10.0,10.0",
              "AAA,20110111100200000,10.2,11.0,9.9,11.0",
              "AAA,20110111175800000,100.0,100.0,100.0,100.0",
              "BBB,20110112095500000,-0.3,-0.3,-0.3,-0.3",
              "BBB,20110112100200000,0.3,0.3,0.3,0.3"]),
    (172800000, ["AAA,20110111000000000,10.3,100.0,9.9,100.0",
                 "BBB,20110112000000000,-0.3,0.3,-0.3,0.3"]),
])
def test_clean_trades(spark, tmp_dir, width, expected):
    assert _run(spark, tmp_dir, CLEAN, width) == sorted(expected)


def test_dirty_trades(spark, tmp_dir):
    assert _run(spark, tmp_dir, DIRTY, 300000) == sorted([
        "CCC,20110111100000000,,5.0,5.0,5.0",
        "DDD,20110111100000000,1.0,1.0,1.0,1.0",
        "DDD,20110111100000000,2.0,2.0,2.0,2.0",
        "EEE,20110111100000000,4.0,4.0,3.0,3.0",
    ])


def test_carriage_returns_and_blank_lines(spark, tmp_dir):
    text = CLEAN.replace("\n", "\r\n") + "\r\n\n"
    assert _run(spark, tmp_dir, text, 172800000) == [
        "AAA,20110111000000000,10.3,100.0,9.9,100.0",
        "BBB,20110112000000000,-0.3,0.3,-0.3,0.3",
    ]


@pytest.mark.parametrize("width", ["0", "-1", "1.5", "five"])
def test_bad_width(width):
    with pytest.raises(SpecError, match="candle.width"):
        CandleSpec.of(width)


def test_bad_date():
    with pytest.raises(SpecError, match="candle.date.from"):
        CandleSpec.of(300000, "20111301")


def test_reversed_session_and_empty_dates_give_nothing(spark, tmp_dir):
    src = Path(tmp_dir) / "in"
    write_text(src / "trades.csv", CLEAN)
    for i, spec in enumerate([CandleSpec.of(300000, "20110111", "20110113", "1800", "1000"),
                              CandleSpec.of(300000, "20110111", "20110111", "1000", "1800")]):
        out = str(Path(tmp_dir) / f"out{i}")
        job.run_csv(spark, str(src), out, spec)
        assert sinks.read_candle_files(spark, out).count() == 0


def test_merge_and_clean_modes(spark, tmp_dir):
    src_ab = Path(tmp_dir) / "ab"
    src_a = Path(tmp_dir) / "a"
    write_text(src_ab / "t.csv", CLEAN)
    write_text(src_a / "t.csv", HEADER + "AAA,F,20110111120000000,1,1.0000,1,1,B\n")
    spec = CandleSpec.of(300000, "20110111", "20110113")
    out = str(Path(tmp_dir) / "merge")
    job.run_csv(spark, str(src_ab), out, spec)
    job.run_csv(spark, str(src_a), out, spec)
    rows = sinks.read_candle_files(spark, out).collect()
    assert sorted(r.symbol for r in rows) == ["AAA", "BBB"]
    assert [r.moment for r in rows if r.symbol == "AAA"] == ["20110111120000000"]
    out2 = str(Path(tmp_dir) / "clean")
    job.run_csv(spark, str(src_ab), out2, spec)
    job.run_csv(spark, str(src_a), out2, spec, clean=True)
    assert [r.symbol for r in sinks.read_candle_files(spark, out2).collect()] == ["AAA"]


def test_sorted_files(spark, tmp_dir):
    from candlewick.sources.trade_lines import read_text_lines

    src = Path(tmp_dir) / "in"
    write_text(src / "t.csv", CLEAN)
    out = str(Path(tmp_dir) / "out")
    job.run_csv(spark, str(src), out, CandleSpec.of(60000, "20110111", "20110113"), sort=True)
    lines = read_text_lines(spark, out).collect()
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line.split(",")[1]))
    for items in by_file.values():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        moments = [m for _, m in items]
        assert moments == sorted(moments)


def test_clean_refuses_input_inside_output(spark, tmp_dir):
    src = Path(tmp_dir) / "out" / "in"
    write_text(src / "t.csv", CLEAN)
    with pytest.raises(ValueError, match="inside the output"):
        job.run_csv(spark, str(src), str(Path(tmp_dir) / "out"), CandleSpec(), clean=True)


def test_invalid_config_fails_before_writing(spark, tmp_dir):
    from candlewick.functions.spec import SpecError

    src = Path(tmp_dir) / "in"
    write_text(src / "t.csv", CLEAN)
    out = Path(tmp_dir) / "out"
    bad = "<configuration><property><name>candle.time.to</name><value>2400</value></property></configuration>"
    with pytest.raises(SpecError, match="candle.time.to"):
        job.run_from_config(spark, str(src), bad, str(out))
    assert not out.exists()
    good = ("<configuration><property><name>candle.width</name><value>60000</value></property>"
            "<property><name>candle.date.from</name><value>20110111</value></property>"
            "<property><name>candle.date.to</name><value>20110113</value></property>"
            "<property><name>candle.width</name><value>172800000</value></property></configuration>")
    job.run_from_config(spark, str(src), good, str(out))
    assert sorted(r.moment for r in sinks.read_candle_files(spark, str(out)).collect()) == [
        "20110111000000000", "20110112000000000"]

"""Trade CSV ingest: line numbering of raw files, parsing and quarantine."""

from __future__ import annotations

from pathlib import Path

from candlewick.sources.trade_lines import ingest_trades, quarantine, read_text_lines
from tests.helpers import write_text

HEADER = "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION"


def test_line_numbers_survive_file_splits(spark, tmp_dir):
    lines = [HEADER] + [f"S{i % 7},F,20230109100000{i % 1000:03d},{10_000_000_000 + i},1.0000,1,1,B"
                        for i in range(20_000)]
    write_text(Path(tmp_dir) / "gw1" / "trades_20230109.csv", "\n".join(lines) + "\n")
    write_text(Path(tmp_dir) / "gw2" / "trades_20230110.csv", "\n".join(lines[:50]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, tmp_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert set(by_file) == {"gw1/trades_20230109.csv", "gw2/trades_20230110.csv"}
    assert by_file["gw1/trades_20230109.csv"] == {i + 1: l for i, l in enumerate(lines)}
    assert by_file["gw2/trades_20230110.csv"] == {i + 1: l for i, l in enumerate(lines[:50])}


# Made-up delivered lines, one per quarantine rule, plus usable ones.
LINES = [
    ("f.csv", 1, HEADER),
    ("f.csv", 2, "AAA,F,20230109100000000,1,10.0000,1,2,B"),
    ("f.csv", 3, "AAA,F,20230109100000000,1,10.0000,1,2"),
    ("f.csv", 4, ",F,20230109100000000,2,10.0000,1,2,B"),
    ("f.csv", 5, "AAA,F,20230109106000000,3,10.0000,1,2,B"),
    ("f.csv", 6, "AAA,F,20230109100000000,x,10.0000,1,2,B"),
    ("f.csv", 7, "AAA,F,20230109100000000,4,N/A,1,2,B"),
    ("f.csv", 8, "\r"),
    ("f.csv", 9, "   "),
    ("f.csv", 10, " AAA ,S,20230109100000000,99999999999,12.50,,,S\r"),
    ("f.csv", 11, "AAA,F,20230109100000000,5,10.00001,1,2,B"),
    ("f.csv", 12, "AAA,F,20231301100000000,6,1.0,1,2,B"),
]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {r.line_no: r.reason for r in quarantine(df).collect()}
    assert got == {3: "fields", 4: "symbol", 5: "moment", 6: "id_deal", 7: "price", 9: "fields",
                   11: "price", 12: "moment"}


def test_typed_rows(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows = {r.line_no: r for r in ingest_trades(df).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    r = rows[10]
    assert r.symbol == " AAA " and r.id_deal == 99999999999 and str(r.price_deal) == "12.5000"
    assert r.volume is None and r.open_pos is None and r.direction == "S"
    assert rows[3].direction is None and rows[9].symbol == "   "

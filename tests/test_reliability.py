"""Cases in which lines, files or input could be lost."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlewick import CandleSpec
from candlewick.functions.parsing import parse_long, parse_moment, parse_price
from candlewick.operators.candles import candle_states
from candlewick.plans import incremental, job
from candlewick.sources import candle_table
from candlewick.sources.candle_table import read_candles
from candlewick.sources.export import write_trade_csv
from candlewick.sources.sinks import write_candle_files
from candlewick.sources.symbol_files import read_symbol_files, write_symbol_files
from candlewick.sources.trade_lines import file_date, read_text_lines
from tests.helpers import bag, write_text

HEADER = "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION"
SPEC = CandleSpec.of(300_000, "20230101", "20240101", "1000", "1800")


def test_lines_survive_a_change_of_parallelism(spark, tmp_dir):
    write_text(Path(tmp_dir) / "trades_20230109.csv", "\n".join(str(i) for i in range(1, 50_001)) + "\n")
    lines = read_text_lines(spark, tmp_dir)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        assert lines.filter(F.col("line_no") == F.col("line").cast("int")).count() == 50_000
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.mark.parametrize("spelling", ["file://{}", "file:{}", "{}/", "{}/../in"])
def test_clean_refuses_every_spelling_of_the_input(spark, tmp_dir, spelling):
    write_text(Path(tmp_dir) / "in" / "trades_20230109.csv", HEADER + "\n")
    with pytest.raises(ValueError, match="refusing"):
        job.run_csv(spark, spelling.format(f"{tmp_dir}/in"), f"{tmp_dir}/in", SPEC, clean=True)
    assert (Path(tmp_dir) / "in" / "trades_20230109.csv").exists()


def test_final_carriage_return_is_malformed(spark):
    df = spark.createDataFrame([("20230109100000000\r", "1\r", "1.0\r")], "m string, i string, p string")
    assert df.select(parse_moment("m"), parse_long("i"), parse_price("p")).first() == (None, None, None)


def test_file_date_after_other_digits(spark):
    df = spark.createDataFrame([("gw1/trades_7_20230109.csv",)], "f string")
    assert str(df.select(file_date("f")).first()[0]) == "2023-01-09"


def test_exported_symbol_with_comma_stays_plain(spark, tmp_dir):
    row = spark.sql("select 'A,B' symbol, 'F' system, timestamp_ntz'2023-01-09 10:00:00' moment, 1L id_deal, 2.5BD price_deal, 1 volume, 2 open_pos, 'B' direction")
    write_trade_csv(row, f"{tmp_dir}/out")
    lines = [r.line for r in read_text_lines(spark, f"{tmp_dir}/out").orderBy("line_no").collect()]
    assert lines == [HEADER, "A,B,F,20230109100000000,1,2.5000,1,2,B"]


# Made-up deliveries of two files.
LINES = [(f, n, line) for f in ("a.csv", "b.csv") for n, line in [(1, HEADER), (2, f"{f[0].upper()},F,20230109100000000,1,10.0000,1,2,B")]]


def test_new_files_under_a_finished_run_are_merged(spark, tmp_dir):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    first, store = lines.filter("file_name = 'a.csv'"), f"{tmp_dir}/store"
    incremental.merge_lines(first, store, SPEC)  # a run that stopped before it was recorded
    assert incremental.update_candles(first, store, "20230109", SPEC)
    assert not incremental.update_candles(first, store, "20230109", SPEC)
    assert incremental.update_candles(lines, store, "20230109", SPEC)
    assert not incremental.update_candles(lines, store, "20230110", SPEC)
    assert [r.symbol for r in read_candles(spark, store).orderBy("symbol").collect()] == ["A", "B"]


def _trades(spark, *rows):
    return spark.createDataFrame(rows, "symbol string, at string, id_deal long, price int").selectExpr(
        "symbol", "cast(at as timestamp_ntz) moment", "id_deal", "cast(price as decimal(15,4)) price_deal")


def test_update_touches_only_its_days_and_survives_a_stop_in_the_middle(spark, tmp_dir, monkeypatch):
    store = f"{tmp_dir}/store"
    old = _trades(spark, ("A", "2023-01-09 10:00:01", 2, 5), (None, "2023-01-10 10:00:00", 3, 7))
    late = _trades(spark, ("A", "2023-01-09 10:00:00", 1, 9))
    candle_table.upsert_states(candle_states(old, SPEC), store)
    untouched = {p: p.stat().st_mtime_ns for p in Path(store).glob("candles/day=2023-01-10/*.parquet")}

    def stop(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(candle_table, "_replace_days", stop)
        with pytest.raises(RuntimeError):
            candle_table.upsert_states(candle_states(late, SPEC), store)
    # As if the days had been emptied when the run stopped.
    for p in Path(store).glob("candles/day=2023-01-09/*.parquet"):
        p.write_bytes(b"")
    candle_table.upsert_states(candle_states(late.limit(0), SPEC), store)
    found = [(r.symbol, *map(int, (r.open, r.high, r.low, r.close))) for r in read_candles(spark, store).orderBy("moment").collect()]
    assert found == [("A", 9, 9, 5, 5), (None, 7, 7, 7, 7)]
    assert untouched == {p: p.stat().st_mtime_ns for p in Path(store).glob("candles/day=2023-01-10/*.parquet")}


def test_a_limit_on_rows_per_file_loses_no_candle(spark, tmp_dir):
    rows = spark.range(40).selectExpr("if(id < 30, 'A', 'B') symbol", "cast(id as string) moment", *[f"cast(id as decimal(13,1)) {p}" for p in ("open", "high", "low", "close")])
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    try:
        write_symbol_files(rows, f"{tmp_dir}/named")
        write_candle_files(rows, f"{tmp_dir}/by-symbol")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert bag(read_symbol_files(spark, f"{tmp_dir}/named").groupBy("file_name").count().collect()) == bag([("A.csv", 30), ("B.csv", 10)])
    assert sorted(p.parent.name for p in Path(tmp_dir).glob("by-symbol/*/part-*")) == ["symbol=A", "symbol=B"]


def test_a_stop_while_pending_days_are_removed_loses_no_candle(spark, tmp_dir, monkeypatch):
    store = f"{tmp_dir}/store"
    rows = [("A", f"2023-01-09 {10 + i // 60}:{i % 60:02}:00", i, i) for i in range(0, 400, 5)]
    remove = candle_table.remove_own_folder

    def half(session, path):
        """Remove some files of a folder and stop; whole paths below it go as usual."""
        if not path.endswith("/pending"):
            return remove(session, path)
        files = sorted(Path(path).glob("day=*/*.parquet"))
        assert len(files) > 1
        for p in files[1:]:
            remove(session, str(p))
        raise RuntimeError("the job was stopped")

    with monkeypatch.context() as m:
        m.setattr(candle_table, "remove_own_folder", half)
        spark.conf.set("spark.sql.files.maxRecordsPerFile", "20")  # days of several files
        try:
            with pytest.raises(RuntimeError):
                candle_table.upsert_states(candle_states(_trades(spark, *rows), SPEC), store)
        finally:
            spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    candle_table.upsert_states(candle_states(_trades(spark, rows[0]).limit(0), SPEC), store)
    assert read_candles(spark, store).count() == len(rows)

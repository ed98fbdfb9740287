"""Named candle files, and reports on repeated and late deliveries; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from candlewick import CandleSpec
from candlewick.operators import deliveries
from candlewick.sources import symbol_files
from tests.helpers import bag

SPEC = CandleSpec.of(300_000, "20230101", "20240101", "1000", "1800")
TRADE = "symbol string, moment timestamp_ntz, id_deal long, price_deal decimal(15,4), volume int, landed_at timestamp_ntz, file_name string, line_no int"


def at(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2023, 1, day, hour, minute)


def delivered(spark):
    return spark.createDataFrame([
        ("A", at(9, 10), 1, Decimal(10), 5, at(9, 20), "a", 2),
        ("A", at(9, 10), 1, Decimal(12), None, at(10, 9), "b", 2),
        (" A", at(9, 10, 1), 2, Decimal(11), 3, at(9, 20), "a", 3),
        ("B", at(9, 10), 3, Decimal(7), None, at(10, 9), "b", 3),
    ], TRADE)


def test_history_takes_the_latest_delivery_whole(spark):
    found = deliveries.trade_history(delivered(spark)).select("id_deal", "price_deal", "volume", "file_name", "n_lines")
    assert bag(found.collect()) == bag([(1, 12.0, None, "b", 2), (2, 11.0, 3, "a", 1), (3, 7.0, None, "b", 1)])


def test_volume_counts_each_deal_once(spark):
    found = deliveries.candles_with_volume(deliveries.trade_history(delivered(spark)), SPEC).drop("moment")
    assert bag(found.collect()) == bag([("A", 12.0, 12.0, 11.0, 11.0, 2, 3, 33.0, 11.0), ("B", 7.0, 7.0, 7.0, 7.0, 1, None, None, None)])


def test_restatements_are_changed_or_new_candles(spark):
    found = deliveries.candle_restatements(delivered(spark), SPEC).drop("moment")
    assert bag(found.collect()) == bag([("A", True, 10.0, 10.0, 10.0, 10.0, 10.0, 12.0, 10.0, 12.0), ("B", False, None, None, None, None, 7.0, 7.0, 7.0, 7.0)])


def test_gaps_and_candles_fill_each_session(spark):
    candles = spark.createDataFrame([("A", at(9, 10)), (" A", at(9, 10)), ("B", at(10, 17, 55)), (None, at(11, 10))], "symbol string, moment timestamp_ntz")
    gaps = deliveries.candle_gaps(candles, SPEC).cache()
    assert bag(gaps.groupBy("symbol", F.to_date("moment").cast("string")).count().collect()) == bag([("A", "2023-01-09", 95), ("A", "2023-01-10", 96), ("B", "2023-01-09", 96), ("B", "2023-01-10", 95)])
    assert bag(gaps.where("n_active > 0").collect()) == bag([("A", at(10, 17, 55), 1), ("B", at(9, 10), 1)])


def test_files_carry_escaped_symbols_and_are_compared(spark, tmp_dir):
    names = {"A/B": "A%2FB.csv", "A%2FB": "A%252FB.csv", ".A": ".A.csv", "_A": "_A.csv", "": ".csv", "a b": "a b.csv", "Ü[\t]": "Ü%5B%09%5D.csv"}
    rows = [(s, m, *[Decimal("1.5")] * 3, None) for s in [*names, None] for m in ("20230109100500000", "20230109100000000")]
    candles = spark.createDataFrame(rows, "symbol string, moment string, open decimal(13,1), high decimal(13,1), low decimal(13,1), close decimal(13,1)")
    golden, actual = f"{tmp_dir}/golden", f"{tmp_dir}/actual"
    symbol_files.write_symbol_files(candles, golden, sort=True)
    assert {p.name for p in Path(golden).iterdir() if not p.name.endswith(".crc")} == set(names.values())
    assert (Path(golden) / "A%2FB.csv").read_text() == "A/B,20230109100000000,1.5,1.5,1.5,\nA/B,20230109100500000,1.5,1.5,1.5,\n"

    symbol_files.write_symbol_files(candles.where("symbol != '_A'"), actual)
    symbol_files.write_symbol_files(candles.where("symbol = 'a b' and moment like '%1005%'"), actual)
    symbol_files.write_symbol_files(candles.limit(1).withColumn("symbol", F.lit("new")), actual)
    report = symbol_files.compare_files(*(symbol_files.read_symbol_files(spark, f) for f in (golden, actual)))
    other = {"_A.csv": ("missing", 2, 0), "a b.csv": ("differ", 2, 1), "new.csv": ("extra", 0, 1)}
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {n: ("same", 2, 2) for n in names.values()} | other

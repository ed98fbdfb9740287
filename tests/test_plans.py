"""Physical plan checks: one shuffle, pushed filters, no Python in the hot path."""

from __future__ import annotations

from pathlib import Path

from candlewick.operators.candles import candles
from candlewick.plans import table_jobs
from candlewick.sources import trade_lines
from tests.helpers import bag, write_text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candles_plan(spark, sf001):
    p = plan(candles(table_jobs.deals(spark, sf001), table_jobs.MAIN))
    assert p.count("Exchange") == 1
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "GreaterThanOrEqual(moment,2023-01-01T00:00)" in p
    assert "LessThan(moment,2024-01-01T00:00)" in p
    assert "ReadSchema: struct<symbol:string,moment:timestamp_ntz,id_deal:bigint,price_deal:decimal(15,4)>" in p


def test_running_close_needs_no_shuffle(spark, sf001):
    from candlewick.operators.windows import with_close

    p = plan(with_close(table_jobs.deals(spark, sf001), table_jobs.MAIN, running=True))
    assert "Exchange" not in p


def test_csv_trades_are_read_in_one_pass(spark, tmp_dir):
    """Headers are skipped and odd lines parsed alike however files are split; nothing is stored, joined or shuffled.  Lines are made up."""
    odd = ['A,F,20230109100000000,1,10.5,1,2,B\r', "", "\r", 'B "x",F,20230109100000001,2,1,,,', "#c,1", "short", " A ,S,not-a-time,x,y,1,2,B,more"]
    for name in ("gw1/trades_1.csv", "gw2/trades_2.csv"):
        write_text(Path(tmp_dir) / name, "\n".join(["#SYMBOL,SYSTEM,MOMENT,ID_DEAL", *odd * 3000]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = trade_lines.read_trades(spark, tmp_dir)
        assert found.rdd.getNumPartitions() > 4
        assert "Exchange" not in plan(found) and "Join" not in plan(found) and "ExistingRDD" not in plan(found)
        numbered = trade_lines.ingest_trades(trade_lines.read_text_lines(spark, tmp_dir)).select(found.columns)
        assert bag(found.collect()) == bag(numbered.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

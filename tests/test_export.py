"""Trade CSV export round-trips through the ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.plans import table_jobs
from candlewick.sources.export import trade_csv_lines, write_trade_csv
from candlewick.sources.trade_lines import ingest_trades, read_text_lines
from tests.helpers import bag


def test_round_trip(spark, sf001, tmp_dir):
    deals = table_jobs.deals(spark, sf001)
    out = f"{tmp_dir}/csv"
    write_trade_csv(deals, out)
    lines = read_text_lines(spark, out)
    headers = lines.filter(F.col("line_no") == 1).select("line").distinct().collect()
    assert [r.line for r in headers] == ["#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION"]
    data = lines.filter(F.col("line_no") > 1).select("line")
    assert bag(data.collect()) == bag(trade_csv_lines(deals).collect())
    text_ok = F.lit(True)
    for c in ("symbol", "system", "direction"):
        text_ok = text_ok & F.col(c).isNotNull() & (F.col(c) != "") & ~F.col(c).contains(",")
    cols = ["symbol", "system", "moment", "id_deal", "price_deal", "volume", "open_pos", "direction"]
    back = ingest_trades(lines).select(*cols).filter(text_ok)
    assert bag(back.collect()) == bag(deals.filter(text_ok).select(*cols).collect())

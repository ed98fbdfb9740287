"""Wall-clock arithmetic is exact and independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from candlewick.functions.formatting import format_moment
from candlewick.functions.parsing import parse_moment
from candlewick.functions.timeops import candle_start, millis_of_day

VALUES = [dt.datetime(2023, 3, 12, 2, 30, 0, 999999), dt.datetime(1969, 12, 31, 23, 59, 59, 500000),
          dt.datetime(1900, 1, 1, 0, 0, 0, 1000), dt.datetime(1970, 1, 1), dt.datetime(2023, 11, 5, 1, 30)]
_rnd = random.Random(11)
VALUES += [dt.datetime(1850, 1, 1) + dt.timedelta(microseconds=_rnd.randrange(0, 250 * 365 * 86400 * 10**6))
           for _ in range(2000)]


def _ms(v: dt.datetime) -> int:
    return (v.hour * 3600 + v.minute * 60 + v.second) * 1000 + v.microsecond // 1000


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_millis_bucket_and_format(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v in VALUES], "m timestamp_ntz")
        rows = df.select("m", millis_of_day("m").alias("ms"), candle_start("m", 420_000).alias("b"),
                         format_moment("m").alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in rows:
        ms = _ms(r.m)
        assert r.ms == ms
        midnight = dt.datetime(r.m.year, r.m.month, r.m.day)
        assert r.b == midnight + dt.timedelta(milliseconds=ms - ms % 420_000)
        assert r.f == r.m.strftime("%Y%m%d%H%M%S") + f"{r.m.microsecond // 1000:03d}"


def test_parse_round_trip(spark):
    texts = ["20230109100000123", "20231301100000000", "20230230100000000", "20230109246000000",
             "20230109236000000", "2023010910000012", "202301091000001234", "2023-01-09 10:00:00.000",
             "20230109235959999", "20240229120000000", "20230229120000000", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_moment("t").alias("m")).select("t", "m", format_moment("m").alias("back")).collect()
    got = {r.t: r for r in rows}
    valid = {"20230109100000123", "20230109235959999", "20240229120000000"}
    for t in texts:
        r = got[t]
        if t in valid:
            assert r.back == t
        else:
            assert r.m is None

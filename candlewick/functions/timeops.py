"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

Candles count from each trade's own midnight, not from the epoch or the
session start, and no time zone is ever applied: all arithmetic is on
zoneless wall-clock values, so a daylight-saving day behaves like any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(moment: Column | str) -> Column:
    """Midnight of the moment's own calendar day, as ``timestamp_ntz``."""
    return F.to_date(_col(moment)).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def millis_of_day(moment: Column | str) -> Column:
    """Milliseconds from the moment's midnight, 0 to 86,399,999.

    Sub-millisecond digits are truncated, never rounded, and no time zone
    is involved.  ``unix_timestamp`` of a zoneless value counts its wall
    clock as seconds (truncated toward zero), and the microseconds within
    the second are the same in every zone, because zone offsets are whole
    seconds; both are plain integer arithmetic on the stored value.
    """
    m = _col(moment)
    truncated = F.unix_timestamp(m)
    micros_in_second = F.pmod(F.unix_micros(m.cast("timestamp")), F.lit(1_000_000))
    before_epoch = (m < F.lit(_EPOCH).cast("timestamp_ntz")) & (micros_in_second != 0)
    seconds = truncated - F.when(before_epoch, F.lit(1)).otherwise(F.lit(0))
    return (F.pmod(seconds, F.lit(86_400)) * 1000 + F.floor(micros_in_second / 1000)).cast("bigint")


def wall_clock_millis(moment: Column | str) -> Column:
    """Whole milliseconds from 1970-01-01 00:00 to the moment, both read off the same clock."""
    days = F.datediff(F.to_date(_col(moment)), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * MS_PER_DAY + millis_of_day(moment)


def candle_start(moment: Column | str, width_ms: int | Column) -> Column:
    """Start of the moment's tumbling bucket: ``midnight + floor(ms / w) * w``.

    Buckets restart every midnight, so the last one of a day may be short and
    any width of a day or more gives one bucket per day.  ``width_ms`` may be a
    literal or a column (one width per row, as when several specs share a scan).
    """
    m = _col(moment)
    w = F.lit(width_ms) if isinstance(width_ms, int) else width_ms
    w = w.cast("bigint")
    ms = millis_of_day(m)
    offset = ms - ms % w
    return F.timestamp_add("MILLISECOND", offset, day_start(m))


def ntz_literal(day: _dt.date) -> Column:
    """A zoneless midnight literal; constant-folded so it reaches the scan."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_date_range(moment: Column | str, date_from: _dt.date, date_to: _dt.date) -> Column:
    """True when the moment's calendar day is in ``[date_from, date_to)``.

    Written as bare comparisons of the column with two literals so Catalyst can
    push it into the Parquet scan.  A NULL moment gives NULL, which filters out.
    """
    m = _col(moment)
    return (m >= ntz_literal(date_from)) & (m < ntz_literal(date_to))


def minute_of_day(moment: Column | str) -> Column:
    """Clock time cut to the minute, as minutes since midnight."""
    m = _col(moment)
    return F.hour(m) * 60 + F.minute(m)


def in_session(moment: Column | str, minute_from: int | Column, minute_to: int | Column) -> Column:
    """True when the clock time cut to the minute is in ``[minute_from, minute_to)``.

    The same session applies on every day; a reversed range selects nothing, so
    there are no overnight sessions.
    """
    mod = minute_of_day(moment)
    return (mod >= minute_from) & (mod < minute_to)

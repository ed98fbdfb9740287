"""Strict parsers for the text fields of trade and candle CSV lines.

Every parser returns NULL for anything it cannot read exactly, instead of
guessing or failing the job: raw delivered files are dirty, and bad values are
set aside by the quarantine rules rather than stopping an ingest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyyMMddHHmmssSSS: 17 ASCII digits, minute and second tens digit 0-5.
MOMENT_17_RE = r"^[0-9]{10}[0-5][0-9][0-5][0-9][0-9]{3}\z"
MOMENT_17_GROUPS_RE = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{3})\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL4_RE = r"^[+-]?[0-9]+(\.[0-9]{1,4})?\z"
DECIMAL1_RE = r"^-?[0-9]+(\.[0-9])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(text: Column | str) -> Column:
    """The field itself, or NULL when it is empty."""
    t = _col(text)
    return F.when(t != "", t)


def parse_moment(text: Column | str) -> Column:
    """Decode ``yyyyMMddHHmmssSSS`` to a millisecond ``timestamp_ntz``.

    Anything but 17 digits naming a real date (month 01-12, valid day) and
    time (hour 00-23, minute and second 00-59) is NULL.  No time zone applies
    and the session's parser policy is left alone.
    """
    t = _col(text)
    # Rewritten to ISO text and cast: one compact expression, which matters
    # because filters on the result are inlined wherever the moment is used.
    iso = F.regexp_replace(t, MOMENT_17_GROUPS_RE, "$1-$2-$3 $4:$5:$6.$7")
    ts = iso.try_cast("timestamp_ntz")
    return F.when(t.rlike(MOMENT_17_RE), ts)


def _try_cast_if(t: Column, pattern: str, type_name: str) -> Column:
    # The pattern admits only well-formed numbers; try_cast then turns an
    # out-of-range value into NULL instead of an error under ANSI mode.
    return F.when(t.rlike(pattern), t.try_cast(type_name))


def parse_long(text: Column | str) -> Column:
    """A signed decimal integer as ``bigint``; NULL if malformed or out of range."""
    return _try_cast_if(_col(text), INTEGER_RE, "bigint")


def parse_int(text: Column | str) -> Column:
    """A signed decimal integer as ``int``; NULL if malformed or out of range."""
    return _try_cast_if(_col(text), INTEGER_RE, "int")


def parse_price(text: Column | str) -> Column:
    """A decimal with at most four decimals as ``decimal(15,4)``."""
    return _try_cast_if(_col(text), DECIMAL4_RE, "decimal(15,4)")


def parse_rounded_price(text: Column | str) -> Column:
    """A candle-file price, at most one decimal, as ``decimal(13,1)``."""
    return _try_cast_if(_col(text), DECIMAL1_RE, "decimal(13,1)")


def strip_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return, if it has one."""
    s = _col(line)
    return F.when(s.endswith("\r"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def remove_white_space(line: Column | str) -> Column:
    """The line with every space, tab and carriage return removed."""
    return F.regexp_replace(_col(line), r"[ \t\r]", "")

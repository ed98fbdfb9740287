"""Rendering of candles and trades as the text of CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.timeops import millis_of_day

CANDLE_PRICE_TYPE = "decimal(13,1)"
TRADE_CSV_HEADER = "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_symbol(symbol: Column | str) -> Column:
    """Strip leading and trailing spaces; case is kept."""
    return F.trim(_col(symbol))


def format_moment(moment: Column | str) -> Column:
    """Render a ``timestamp_ntz`` as 17 digits ``yyyyMMddHHmmssSSS``.

    Built from the calendar fields rather than ``date_format`` so the session
    time zone can never shift a wall-clock value.
    """
    m = _col(moment)

    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    return F.concat(
        pad(F.year(m), 4), pad(F.month(m), 2), pad(F.dayofmonth(m), 2),
        pad(F.hour(m), 2), pad(F.minute(m), 2), pad(F.second(m), 2),
        pad(millis_of_day(m) % 1000, 3),
    )


def round_price(price: Column | str, scale: int = 1) -> Column:
    """Round an exact decimal price, halves away from zero (0.25 -> 0.3).

    ``round`` on a decimal is HALF_UP on the magnitude, unlike ``bround``;
    NULL stays NULL.
    """
    return F.round(_col(price), scale).cast(f"decimal({12 + scale},{scale})")


def format_price4(price: Column | str) -> Column:
    """A price with exactly four decimals, minus sign when negative."""
    return _col(price).cast("decimal(15,4)").cast("string")


def csv_field(value: Column) -> Column:
    """The value as CSV text, NULL as an empty field."""
    return F.coalesce(value.cast("string"), F.lit(""))

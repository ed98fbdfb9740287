"""Candle parameters: width, date range and daily session.

A configuration document is XML whose root holds child elements (any tag),
each with a ``name`` and a ``value`` element.  Later names override earlier
ones, names are case-sensitive and unrecognised names are ignored.  Missing
recognised names take the defaults below.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import re
import xml.etree.ElementTree as ET

# Recognised property names and their defaults (width in ms, dates yyyyMMdd,
# session times HHmm).  Date and session ends are exclusive.
WIDTH = "candle.width"
DATE_FROM = "candle.date.from"
DATE_TO = "candle.date.to"
TIME_FROM = "candle.time.from"
TIME_TO = "candle.time.to"
DEFAULTS = {
    WIDTH: "300000",
    DATE_FROM: "19000101",
    DATE_TO: "20200101",
    TIME_FROM: "1000",
    TIME_TO: "1800",
}

_WIDTH_RE = re.compile(r"[+-]?[0-9]+")
_DATE_RE = re.compile(r"[0-9]{8}")
_TIME_RE = re.compile(r"([01][0-9]|2[0-3])[0-5][0-9]")


class SpecError(ValueError):
    """An invalid candle configuration; the message names the parameter."""


@dataclasses.dataclass(frozen=True)
class CandleSpec:
    """Validated candle parameters.

    ``time_from`` and ``time_to`` are four-digit ``HHmm`` text.  Nothing
    requires ``from < to``: a reversed or empty range is valid and simply
    selects no trades.
    """

    width_ms: int = 300_000
    date_from: _dt.date = _dt.date(1900, 1, 1)
    date_to: _dt.date = _dt.date(2020, 1, 1)
    time_from: str = "1000"
    time_to: str = "1800"

    def __post_init__(self) -> None:
        if not isinstance(self.width_ms, int) or isinstance(self.width_ms, bool) or self.width_ms <= 0:
            raise SpecError(f"{WIDTH}: width must be a positive integer, got {self.width_ms!r}")
        for name, t in ((TIME_FROM, self.time_from), (TIME_TO, self.time_to)):
            if not isinstance(t, str) or not _TIME_RE.fullmatch(t):
                raise SpecError(f"{name}: time must be HHmm with HH 00-23 and mm 00-59, got {t!r}")

    @property
    def minute_from(self) -> int:
        return int(self.time_from[:2]) * 60 + int(self.time_from[2:])

    @property
    def minute_to(self) -> int:
        return int(self.time_to[:2]) * 60 + int(self.time_to[2:])

    @classmethod
    def of(cls, width_ms: int = 300_000, date_from: str = "19000101", date_to: str = "20200101",
           time_from: str = "1000", time_to: str = "1800") -> "CandleSpec":
        """Build from the textual forms used in configuration files."""
        return from_properties({WIDTH: str(width_ms), DATE_FROM: date_from, DATE_TO: date_to,
                                TIME_FROM: time_from, TIME_TO: time_to})

    @classmethod
    def from_xml(cls, text: str) -> "CandleSpec":
        """Parse and validate one configuration document; raises SpecError."""
        return from_properties(parse_properties(text))


def _parse_date(name: str, value: str | None) -> _dt.date:
    if value is None or not _DATE_RE.fullmatch(value):
        raise SpecError(f"{name}: date must be 8 digits yyyyMMdd, got {value!r}")
    try:
        return _dt.date(int(value[:4]), int(value[4:6]), int(value[6:]))
    except ValueError:
        raise SpecError(f"{name}: no such day {value!r}") from None


def _parse_width(value: str | None) -> int:
    text = value.strip() if value is not None else None
    if text is None or not _WIDTH_RE.fullmatch(text) or int(text) <= 0:
        raise SpecError(f"{WIDTH}: width must be an integer above 0, got {value!r}")
    return int(text)


def parse_properties(text: str) -> dict[str, str | None]:
    """Name -> value text of every child of the root; the last one wins.

    Raises SpecError when the document is not well formed or a child lacks a
    ``name`` or ``value`` element.  An empty element has the value None.
    """
    try:
        root = ET.fromstring(text)
    except ET.ParseError as e:
        raise SpecError(f"configuration is not well-formed XML: {e}") from None
    props: dict[str, str | None] = {}
    for child in root:
        name, value = child.find("name"), child.find("value")
        if name is None or value is None:
            raise SpecError(f"configuration element <{child.tag}> lacks a name or value")
        if name.text is not None:
            props[name.text] = value.text
    return props


def from_properties(props: dict[str, str | None]) -> CandleSpec:
    """Apply defaults to recognised names and validate; raises SpecError."""
    merged = {k: props.get(k, v) for k, v in DEFAULTS.items()}
    width = _parse_width(merged[WIDTH])
    d_from = _parse_date(DATE_FROM, merged[DATE_FROM])
    d_to = _parse_date(DATE_TO, merged[DATE_TO])
    for name in (TIME_FROM, TIME_TO):
        t = merged[name]
        if t is None or not _TIME_RE.fullmatch(t):
            raise SpecError(f"{name}: time must be HHmm with HH 00-23 and mm 00-59, got {t!r}")
    return CandleSpec(width, d_from, d_to, merged[TIME_FROM], merged[TIME_TO])


def resolve(text: str | None) -> tuple[CandleSpec | None, str | None]:
    """(spec, None) for a valid document, (None, reason) otherwise."""
    if text is None:
        return None, "configuration is NULL"
    try:
        return CandleSpec.from_xml(text), None
    except SpecError as e:
        return None, str(e)

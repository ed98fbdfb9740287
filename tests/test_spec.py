"""Configuration documents: defaults, last-one-wins, validation."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.functions.spec import CandleSpec, SpecError, resolve


def doc(*props, root="configuration", tag="property"):
    body = "".join(f"<{tag}><name>{n}</name><value>{v}</value></{tag}>" for n, v in props)
    return f"<{root}>{body}</{root}>"


CASES = [
    ("defaults", "<configuration></configuration>", (300000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("repeated", doc(("candle.width", "60000"), ("candle.width", "900000")), (900000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("unknown", doc(("candle.volume.min", "10"), ("candle.date.from", "20230101")), (300000, dt.date(2023, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("upper", doc(("CANDLE.WIDTH", "60000")), (300000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("tags", doc(("candle.width", "600000"), root="conf", tag="p"), (600000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("padded", doc(("candle.width", " 300000 ")), (300000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("reversed", doc(("candle.time.from", "1800"), ("candle.time.to", "1000")), (300000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1800", "1000")),
    ("comment", "<configuration><!-- five minute bars --><property>\n <name>candle.width</name>\n <value>300000</value>\n</property></configuration>", (300000, dt.date(1900, 1, 1), dt.date(2020, 1, 1), "1000", "1800")),
    ("zero", doc(("candle.width", "0")), None),
    ("negative", doc(("candle.width", "-1")), None),
    ("fraction", doc(("candle.width", "1.5")), None),
    ("text", doc(("candle.width", "five")), None),
    ("month", doc(("candle.date.from", "20231301")), None),
    ("day", doc(("candle.date.from", "20230230")), None),
    ("t2400", doc(("candle.time.to", "2400")), None),
    ("minute", doc(("candle.time.from", "0960")), None),
    ("no_value", "<configuration><property><name>candle.width</name></property></configuration>", None),
    ("broken", "<configuration><property><name>candle.width</name><value>300000</value>", None),
    ("empty_value", doc(("candle.width", "")), None),
]


@pytest.mark.parametrize("name,text,expected", CASES, ids=[c[0] for c in CASES])
def test_resolve(name, text, expected):
    spec, error = resolve(text)
    if expected is None:
        assert spec is None and error
    else:
        assert error is None
        assert (spec.width_ms, spec.date_from, spec.date_to, spec.time_from, spec.time_to) == expected


def test_error_names_parameter():
    with pytest.raises(SpecError, match="candle.time.to"):
        CandleSpec.from_xml(doc(("candle.time.to", "2400")))

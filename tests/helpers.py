"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime
import decimal
import math


def normalise(value):
    """Compare floats and decimals to 9 significant digits; timestamps naive."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(repr(tuple(normalise(v) for v in r)) for r in rows)


def assert_same_rows(got, expected, label: str = "") -> None:
    a, b = bag(got), bag(expected)
    only_got = list((a - b).items())[:5]
    only_exp = list((b - a).items())[:5]
    assert not only_got and not only_exp, f"{label}: only in result {only_got}; only in reference {only_exp}"

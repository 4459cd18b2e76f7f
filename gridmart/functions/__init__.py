"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gridmart.functions.dates import (
    date_attributes,
    is_weekend,
    parse_iso_date,
    utc_date,
)
from gridmart.functions.labels import margin_tier, region, severity_label
from gridmart.functions.numbers import (
    fit_decimal,
    half_even_int,
    half_up_double,
    to_money,
)
from gridmart.functions.text import WHITESPACE, clean_text, strip_text

__all__ = [
    "WHITESPACE",
    "clean_text",
    "date_attributes",
    "fit_decimal",
    "half_even_int",
    "half_up_double",
    "is_weekend",
    "margin_tier",
    "parse_iso_date",
    "region",
    "severity_label",
    "strip_text",
    "to_money",
    "utc_date",
]

"""Banding and lookup labels of the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales region of each province, matched exactly and case-sensitively;
# any other value is 'Unknown'.
REGION_OF_PROVINCE = {
    "Gauteng": "North",
    "Limpopo": "North",
    "Mpumalanga": "North",
    "North West": "North",
    "Western Cape": "South",
    "Eastern Cape": "South",
    "Northern Cape": "South",
    "KwaZulu-Natal": "East",
    "Free State": "Central",
}
UNKNOWN_REGION = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_label(stage: Column | str) -> Column:
    """None at stage 0, Low up to 2, Medium up to 4, otherwise High (NULL too)."""
    s = _col(stage)
    return (
        F.when(s == 0, F.lit("None"))
        .when(s <= 2, F.lit("Low"))
        .when(s <= 4, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def margin_tier(margin_pct: Column | str) -> Column:
    """High Margin from 40%, Medium Margin from 25%, otherwise Low Margin."""
    p = _col(margin_pct)
    return (
        F.when(p >= 40, F.lit("High Margin"))
        .when(p >= 25, F.lit("Medium Margin"))
        .otherwise(F.lit("Low Margin"))
    )


def region(province: Column | str) -> Column:
    """Sales region from an exact province name."""
    p = _col(province)
    expr = None
    for label in dict.fromkeys(REGION_OF_PROVINCE.values()):
        names = [k for k, v in REGION_OF_PROVINCE.items() if v == label]
        cond = p.isin(names)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_REGION))

"""Scalar expressions: whitespace, dates, rounding, labels, time zones."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridmart.functions import (
    WHITESPACE,
    clean_text,
    half_even_int,
    is_weekend,
    margin_tier,
    parse_iso_date,
    region,
    severity_label,
    to_money,
    utc_date,
)


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("ws", list(WHITESPACE))
def test_every_whitespace_kind_is_stripped(spark, ws):
    assert _one(spark, clean_text("s"), f"{ws}P00012{ws}{ws}", "s string") == "P00012"


def test_blank_text_becomes_null_and_case_is_kept(spark):
    assert _one(spark, clean_text("s"), " \t  ", "s string") is None
    assert _one(spark, clean_text("s"), " gauteng ", "s string") == "gauteng"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-02-29", datetime.date(2024, 2, 29)),
        ("2024-02-30", None),
        ("05/03/2024", None),
        ("2024-1-5", None),
        ("not-a-date", None),
        ("20240-01-01", None),
        ("", None),
    ],
)
def test_iso_dates_are_strict(spark, text, expected):
    assert _one(spark, parse_iso_date("s"), text, "s string") == expected


@pytest.mark.parametrize("value,expected", [(2.5, 2), (3.5, 4), (2.7, 3), (-2.5, -2), (float("nan"), None), (None, None)])
def test_half_even_integers(spark, value, expected):
    assert _one(spark, half_even_int("x"), value, "x double") == expected


@pytest.mark.parametrize("value,expected", [(1.005, Decimal("1.01")), (0.125, Decimal("0.13")), (float("nan"), None)])
def test_money_rounds_half_up(spark, value, expected):
    assert _one(spark, to_money("x"), value, "x double") == expected


def test_money_overflow_is_an_error(spark):
    with pytest.raises(Exception, match="does not fit"):
        _one(spark, to_money("x", "revenue"), 123456789.0, "x double")


@pytest.mark.parametrize("stage,label", [(0, "None"), (1, "Low"), (2, "Low"), (-1, "Low"), (3, "Medium"),
                                         (4, "Medium"), (5, "High"), (7, "High"), (None, "High")])
def test_severity_labels(spark, stage, label):
    assert _one(spark, severity_label("s"), stage, "s int") == label


@pytest.mark.parametrize("pct,tier", [(Decimal("40.00"), "High Margin"), (Decimal("39.99"), "Medium Margin"),
                                      (Decimal("25.00"), "Medium Margin"), (Decimal("-5.00"), "Low Margin"),
                                      (None, "Low Margin")])
def test_margin_tiers(spark, pct, tier):
    assert _one(spark, margin_tier("p"), pct, "p decimal(5,2)") == tier


@pytest.mark.parametrize("province,expected", [("Gauteng", "North"), ("gauteng", "Unknown"), ("KZN", "Unknown"),
                                               ("KwaZulu-Natal", "East"), ("Free State", "Central"),
                                               ("Eastern Cape", "South"), (None, "Unknown")])
def test_regions_match_exactly(spark, province, expected):
    assert _one(spark, region("p"), province, "p string") == expected


def test_weekend_is_saturday_and_sunday(spark):
    days = spark.range(7).select(F.date_add(F.lit(datetime.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    flags = [r["w"] for r in days.orderBy("d").select(is_weekend("d").alias("w")).collect()]
    assert flags == [0, 0, 0, 0, 0, 1, 1]  # 2024-01-01 is a Monday


def test_utc_date_ignores_session_time_zone(spark):
    instant = datetime.datetime(2024, 1, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Africa/Johannesburg", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("t").alias("d")).first()["d"] == datetime.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shuffle_partitions_scale_with_input():
    from gridmart.session import TARGET_PARTITION_BYTES, recommended_conf, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // TARGET_PARTITION_BYTES
    conf = recommended_conf(10 * 2**30)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 40


def test_whitespace_set_is_every_unicode_space():
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_clean_text_matches_python_strip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up text mixing ids, letters, marks and every kind of whitespace.
    alphabet = st.sampled_from(list(WHITESPACE) + list("P0012 abé​,\"'"))
    samples: list[str] = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet=alphabet, max_size=8))
    def collect(s):
        samples.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r["c"] for r in df.select(clean_text("s").alias("c")).collect()]
    assert got == [(s.strip() or None) for s in samples]

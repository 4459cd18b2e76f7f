"""Intervals of the outage effect against theory, planted effects and other orders of rows."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np

from gridmart.operators.confidence import change_interval, store_outage_confidence
from gridmart.plans import jobs
from tests.helpers import assert_same_rows


def test_interval_is_as_wide_as_theory_says():
    rng = np.random.default_rng(3)
    high, none = rng.normal(80, 10, 200), rng.normal(100, 10, 400)
    low, top = change_interval(high, none)
    ratio = high.mean() / none.mean()
    error = 100 * ratio * np.hypot(high.std() / high.mean() / 200 ** 0.5, none.std() / none.mean() / 400 ** 0.5)
    middle = 100 * (ratio - 1)
    assert abs(low - (middle - 1.96 * error)) < 0.3 * error and abs(top - (middle + 1.96 * error)) < 0.3 * error
    assert change_interval(high[::-1], none[::-1]) == (low, top)
    assert change_interval(high[:29], none) == (None, None)


def test_planted_effects_lie_within_intervals(spark):
    # Made-up stores: one earns 30 % less on heavy days, one the same, one has too few days.
    rng = np.random.default_rng(5)
    days = [(date(2024, 1, 1) + timedelta(i), 5 if i % 4 == 0 else 0) for i in range(300)]
    rows = [(s, d, Decimal(round(rng.normal(100, 8) * (1 - effect * (stage > 0)), 2)), stage)
            for s, effect, n in (("S1", 0.3, 300), ("S2", 0.0, 300), ("S3", 0.3, 60)) for d, stage in days[:n]]
    columns = "store_id string, sale_date date, revenue decimal(10,2), loadshed_stage int"
    fact = spark.createDataFrame(rows + [(None, days[0][0], Decimal(5), 0)], columns)
    found = {r["store_id"]: r for r in store_outage_confidence(fact).collect()}
    assert set(found) == {"S1", "S2", "S3"}
    assert found["S1"]["pct_low"] < -30 < found["S1"]["pct_high"] < -20
    assert found["S2"]["pct_low"] < 0 < found["S2"]["pct_high"]
    assert found["S3"]["pct_low"] is found["S3"]["pct_high"] is None and found["S3"]["pct_change"] is not None
    alone = store_outage_confidence(spark.createDataFrame(rows[:300][::-1], columns).repartition(5)).collect()
    assert alone == [found["S1"]]
    assert store_outage_confidence(fact.limit(0)).collect() == []


def test_other_columns_equal_the_plain_report(spark, odd_dir):
    plain = jobs.store_outage_impact(spark, odd_dir).select("store_id", "high_days", "no_outage_days", "pct_change")
    found = jobs.store_outage_confidence(spark, odd_dir).collect()
    assert_same_rows([r[:4] for r in found], plain.collect(), "confidence")
    assert all(r["pct_low"] <= r["pct_change"] <= r["pct_high"] for r in found if r["pct_low"] is not None)
    assert any(r["pct_low"] is not None for r in found)

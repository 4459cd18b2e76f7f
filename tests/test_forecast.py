"""Forecasts of transactions: accuracy on held-out sales and what they depend on."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gridmart.operators.forecast import fit_factors, forecast_store_transactions
from gridmart.plans import jobs

CUTOFF = date(2025, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_mean_of_the_past(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such data folder")
    found = jobs.forecast_store_transactions(spark, folder).collect()
    sold = jobs.models(spark, folder).stg_sales.where("store_id is not null").groupBy("store_id", "sale_date").agg(F.countDistinct("sale_id")).collect()
    actual = {(s, d): n for s, d, n in sold}
    past = {s for s, d in actual if d and d < CUTOFF}
    assert len(found) == len({(r["store_id"], r["date"]) for r in found}) == 365 * len(past)
    first = date(2023, 1, 1)
    naive = {s: sum(n for (t, d), n in actual.items() if t == s and first <= d < CUTOFF) / (CUTOFF - first).days for s in past}
    error = lambda guess: math.sqrt(sum((guess(r) - actual.get((r["store_id"], r["date"]), 0)) ** 2 for r in found) / len(found))
    assert all(r["predicted_transactions"] >= 0 for r in found)
    mine, theirs = error(lambda r: r["predicted_transactions"]), error(lambda r: naive[r["store_id"]])
    print(scale, mine, theirs)
    assert mine <= theirs


def test_later_sales_change_no_forecast(spark, small_dir):
    m = jobs.models(spark, small_dir)
    schedule = jobs.expand_outage_schedule(spark, small_dir)
    rows = lambda sales: sorted(map(tuple, forecast_store_transactions(sales, schedule).collect()))
    later = F.col("sale_date") >= F.lit(CUTOFF)
    changed = m.stg_sales.where(~later).unionByName(m.stg_sales.where(later).withColumn("store_id", F.lit("S00001")).sample(0.5, seed=1))
    assert rows(m.stg_sales) == rows(changed)
    assert rows(m.stg_sales.where("false")) == []


def test_planted_factors_are_found():
    weekday, month, stage = {1: 0.8, 2: 1.2}, {1: 0.9, 2: 1.0, 3: 1.1}, {0: 1.1, 5: 0.7}
    cells = [(w, m, s, 500, 500 * 40 * a * b * c) for w, a in weekday.items() for m, b in month.items() for s, c in stage.items()]
    found = fit_factors(cells)
    assert math.isclose(found[2][5] / found[2][0], 0.7 / 1.1, rel_tol=0.02)
    assert math.isclose(found[0][1] / found[0][2], 0.8 / 1.2, rel_tol=0.02)
    assert fit_factors([]) == [{}, {}, {}]


def test_a_store_sells_fewer_on_planned_outage_days(spark):
    # Made-up sales: ten a day without load shedding, five at stage 6.
    days = [(date(2024, 1, 1) + timedelta(i), 6 if i % 3 == 0 else 0) for i in range(400)]
    sales = [("S1", d, f"{d}-{n}") for d, s in days if d < CUTOFF for n in range(5 if s else 10)]
    stg = spark.createDataFrame(sales, "store_id string, sale_date date, sale_id string")
    schedule = spark.createDataFrame(days, "date date, stage int")
    found = forecast_store_transactions(stg, schedule, start=date(2024, 1, 1)).collect()
    assert len(found) == 34
    assert all(abs(r["predicted_transactions"] - (5 if r["planned_stage"] else 10)) < 1.2 for r in found)

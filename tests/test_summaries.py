"""Figures read from the summary per store and month against exact ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridmart.operators import summaries
from gridmart.plans import jobs
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_trailing_months_match_exact_counts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = jobs.province_trailing_year(spark, folder).collect()
    exact = duck_for(folder).execute(summaries.PROVINCE_TRAILING_MONTHS_SQL).fetchall()
    assert_same_rows([r[:6] for r in found], [r[:6] for r in exact], "trailing year")
    counts = {r[:3]: r[6] for r in exact}
    assert all(abs(r["transactions"] - counts[tuple(r[:3])]) <= 0.02 * counts[tuple(r[:3])] for r in found)


def test_any_slice_comes_from_the_summary(spark, small_dir):
    fact = jobs.fact_sales(spark, small_dir)
    chosen = (F.col("sale_year") == 2024) & F.col("sale_month").isin(2, 3, 7) & (F.col("store_id") > "S00003")
    found = summaries.summarise_store_months(fact).where(chosen).agg(*summaries.merged()).select(*summaries.headline_figures()).first()
    rows = fact.where(chosen)
    exact = rows.agg(F.sum("revenue"), F.count_distinct("sale_id")).first()
    assert found["revenue"] == exact[0] and abs(found["transactions"] - exact[1]) <= 0.02 * exact[1]


def test_months_without_sales_and_repeated_ids(spark):
    # Made-up sales: the same id in two months and stores, then none for over a year.
    columns = "store_id string, sale_year int, sale_month int, sale_id string, revenue decimal(10,2), gross_profit decimal(10,2)"
    sales = [("S1", 2023, 12, "a", Decimal(10), Decimal(4)), ("S2", 2024, 1, "a", Decimal(30), None), ("S1", 2025, 3, "b", Decimal(5), Decimal(5))]
    stores = spark.createDataFrame([("S1", "Gauteng"), ("S2", "Gauteng")], "store_id string, province string")
    summary = summaries.summarise_store_months(spark.createDataFrame(sales, columns))
    found = {(r[1], r[2]): tuple(r[3:]) for r in summaries.province_trailing_months(summary, stores).collect()}
    assert len(found) == 16
    assert found[2023, 12] == (1, Decimal(10), 40.0, 1)
    assert found[2024, 11] == (2, Decimal(40), 10.0, 1)
    assert found[2024, 12] == (1, Decimal(30), None, 1)
    assert found[2025, 2] == (0, Decimal(0), None, 0)
    assert found[2025, 3] == (1, Decimal(5), 100.0, 1)
    assert summaries.province_trailing_months(summary.limit(0), stores).collect() == []

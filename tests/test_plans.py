"""Physical plans: no Python in the hot path, narrow landing, broadcast
calendar, pushed-down filters and pruned columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridmart.operators import ingest as ing
from gridmart.plans import jobs, refresh
from gridmart.plans.models import models_from_raw
from gridmart.sources.raw import read_raw_tables
from gridmart.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_the_mart_runs_without_python(spark, small_dir):
    text = plan_text(jobs.models(spark, small_dir).mart_monthly_revenue)
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["sales_star", "revenue_by_store", "store_outage_impact",
                                  "upsert_sales_versions", "calendar_plan_mismatches", "outage_streaks",
                                  "product_outage_sensitivity", "top_products"])
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_landing_is_narrow_and_pushes_filters(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    text = plan_text(ing.ingest_sales(raw.sales, ing.FIXED_LOADED_AT))
    assert "Exchange" not in text
    assert "PushedFilters" in text and "IsNotNull(sale_id)" in text


def test_reading_raw_sales_never_shuffles_them(spark, small_dir):
    assert "Exchange" not in plan_text(read_raw_tables(spark, small_dir).sales)


def test_calendar_is_broadcast(spark, small_dir):
    text = plan_text(jobs.models(spark, small_dir).fact_sales)
    assert "BroadcastHashJoin" in text


def test_reports_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.revenue_kpis(spark, small_dir))
    sales_scans = [line for line in text.splitlines() if "ReadSchema" in line and "sale_id" in line]
    assert sales_scans, text
    for line in sales_scans:
        assert "unit_cost" not in line and "received_at" not in line


def test_a_month_of_the_fact_is_stored_once_and_not_by_every_task(spark, small_dir, tmp_path):
    models = models_from_raw(read_raw_tables(spark, small_dir), ing.FIXED_LOADED_AT)
    models.landed_sales = models.landed_sales.repartition(6)
    files_open = spark.conf.get(refresh.OPEN_FILES_CONF)
    warehouse = Warehouse(spark, str(tmp_path))
    refresh.write_marts(warehouse, models)
    fact = refresh.read_fact(warehouse)
    months = fact.select("sale_year", "sale_month").distinct().count()
    assert months > refresh.MONTHS_AT_ONCE
    assert len(fact.inputFiles()) == months
    assert fact.exceptAll(models.fact_sales).isEmpty() and models.fact_sales.exceptAll(fact).isEmpty()
    assert spark.conf.get(refresh.OPEN_FILES_CONF) == files_open

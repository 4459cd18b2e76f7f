"""Laws the models must keep on any input, checked on the odd-rows copy."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridmart.operators import ingest as ing
from gridmart.operators import marts
from gridmart.operators.ingest import FIXED_LOADED_AT
from gridmart.plans import jobs
from gridmart.plans.models import ModelSet
from gridmart.schemas import SALES_RULES
from gridmart.sources.raw import read_raw_tables
from tests.helpers import assert_same_rows


def test_rows_in_equal_landed_plus_dropped(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir).sales
    valid = ing.validity(raw, SALES_RULES)
    counts = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(valid).alias("ok")).first()
    assert ing.ingest_sales(raw, FIXED_LOADED_AT).count() == counts["ok"]
    assert counts["n"] >= counts["ok"]


def test_rejects_and_staged_rows_add_up_to_raw(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir).sales
    staged = jobs.stg_sales(spark, odd_dir).count()
    assert jobs.sales_rejects(spark, odd_dir).count() + staged == raw.count()


def test_weekend_plus_weekday_is_total(spark, odd_dir):
    mart = jobs.mart_monthly_revenue(spark, odd_dir)
    bad = mart.where(F.col("weekend_revenue") + F.col("weekday_revenue") != F.col("total_revenue")).count()
    assert bad == 0


def test_fact_keeps_staged_rows_when_calendar_dates_are_unique(spark, odd_dir):
    m = jobs.models(spark, odd_dir)
    unique_calendar = m.stg_loadshedding.dropDuplicates(["loadshed_date"])
    fact = marts.fact_sales(m.stg_sales.drop("loaded_at"), unique_calendar)
    assert fact.count() == m.stg_sales.count()


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)

    def mart(parts: int):
        m = ModelSet(
            landed_sales=ing.ingest_sales(raw.sales.repartition(parts), FIXED_LOADED_AT),
            landed_products=ing.ingest_products(raw.products.repartition(parts), FIXED_LOADED_AT),
            landed_stores=ing.ingest_stores(raw.stores, FIXED_LOADED_AT),
            landed_loadshedding=ing.ingest_outage_calendar(raw.calendar.repartition(parts), FIXED_LOADED_AT),
        )
        return m.mart_monthly_revenue.collect()

    assert_same_rows(mart(1), mart(13), "mart by partition count")


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    once = jobs.ingest_sales(spark, odd_dir)
    again = ing.clean(once.drop("_loaded_at", "_source_file"), FIXED_LOADED_AT, F.col("source_file"))
    assert_same_rows(once.collect(), again.collect(), "idempotent cleaning")

"""Runnable jobs: each takes a SparkSession and the folder of raw feed tables.

These are the entry points a scheduler calls. Read-only reports build their
whole chain (landing rules, staging, fact, report) as one lazy plan from the
raw tables, so Catalyst prunes every column and step the report does not
need. Jobs that store tables write under the session's warehouse folder
(see gridmart.sources.warehouse), in a sub-folder per job and input folder.
Reproducible runs stamp rows with FIXED_LOADED_AT.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import approx as apx
from gridmart.operators import bridge, confidence, forecast, history
from gridmart.operators import calendar as cal
from gridmart.operators import deliveries as dlv
from gridmart.operators import ingest as ing
from gridmart.operators import outage as out
from gridmart.operators import pricing as prc
from gridmart.operators import quality as qc
from gridmart.operators import repairs
from gridmart.operators import reports as rep
from gridmart.operators import summaries
from gridmart.operators.ingest import FIXED_LOADED_AT
from gridmart.plans import arrivals, incremental, landing, refresh
from gridmart.plans.models import ModelSet, models_from_raw
from gridmart.schemas import CALENDAR_RULES, PRODUCTS_RULES, SALES_RULES, STORES_RULES, RuleSet
from gridmart.sources.raw import read_raw_tables
from gridmart.sources.warehouse import Warehouse, default_warehouse_root

# Each task writes up to so many quarters of arrival side by side, without sorting its rows first.
QUARTERS_AT_ONCE = 16


def models(spark: SparkSession, sf_dir: str) -> ModelSet:
    """The model chain over the raw feeds of sf_dir, built lazily."""
    return models_from_raw(read_raw_tables(spark, sf_dir), FIXED_LOADED_AT)


def job_warehouse(spark: SparkSession, sf_dir: str, job: str, fresh: bool = False) -> Warehouse:
    """The warehouse of a job over one input folder, under the session's warehouse. A later run of
    the job replaces its tables. Jobs that replay all deliveries into a table take a fresh warehouse
    for each run; those that keep such a table up to date over many runs use the operators of
    gridmart.plans with a warehouse of their choice."""
    folder = os.path.normpath(sf_dir)
    tag = f"{os.path.basename(folder) or 'data'}-{zlib.crc32(folder.encode()):08x}"
    return Warehouse(spark, f"{default_warehouse_root(spark)}/{job}/{tag}" + (f"/{uuid.uuid4().hex[:12]}" if fresh else ""))


def stored(spark: SparkSession, sf_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Store df as table `name` in place of the one that the last run stored,
    under that name in SQL too, and read it back."""
    wh = job_warehouse(spark, sf_dir, name)
    wh.replace(df, name)
    wh.publish(name)
    return wh.read(name)


# -- landing ---------------------------------------------------------------

def land(spark: SparkSession, sf_dir: str, rules: RuleSet) -> DataFrame:
    """Land one dataset with its summary (rows read and kept) and return the
    landed table; raises LandingFailed when it can't be landed."""
    wh = job_warehouse(spark, sf_dir, rules.landed_table)
    raw = read_raw_tables(spark, sf_dir).table(rules.raw_table)
    run = landing.LandingRun(FIXED_LOADED_AT, (landing.land_dataset(raw, rules, wh, FIXED_LOADED_AT),))
    wh.replace(run.summary(spark).coalesce(1), landing.SUMMARY_TABLE)
    if not run.all_landed:
        raise landing.LandingFailed(run.outcomes[0].error)
    return wh.read(rules.landed_table)


def ingest_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return land(spark, sf_dir, SALES_RULES)


def ingest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return land(spark, sf_dir, PRODUCTS_RULES)


def ingest_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return land(spark, sf_dir, STORES_RULES)


def ingest_outage_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return land(spark, sf_dir, CALENDAR_RULES)


def sales_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rejected sales rows and return them."""
    return stored(spark, sf_dir, ing.sales_rejects(read_raw_tables(spark, sf_dir).sales), landing.REJECTS_TABLE)


# -- models ----------------------------------------------------------------

def staging_view(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Publish one staging model as a SQL view and return it."""
    models(spark, sf_dir).views()[name].createOrReplaceTempView(name)
    return spark.table(name)


def stg_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging_view(spark, sf_dir, "stg_sales")


def stg_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging_view(spark, sf_dir, "stg_products")


def stg_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging_view(spark, sf_dir, "stg_stores")


def stg_loadshedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging_view(spark, sf_dir, "stg_loadshedding")


def dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored(spark, sf_dir, models(spark, sf_dir).dim_products, "dim_products")


def dim_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored(spark, sf_dir, models(spark, sf_dir).dim_stores, "dim_stores")


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stored(spark, sf_dir, models(spark, sf_dir).fact_sales, "fact_sales")


def mart_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the monthly mart and return it in year, month, store order."""
    return refresh.in_mart_order(
        stored(spark, sf_dir, models(spark, sf_dir).mart_monthly_revenue, "mart_monthly_revenue"))


def sales_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models(spark, sf_dir).sales_star


def price_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return prc.price_sales(m.stg_sales, m.dim_products)


def price_mismatch_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prc.price_mismatch_sales(models(spark, sf_dir).stg_sales)


# -- versions and deliveries -------------------------------------------------

def upsert_sales_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dlv.upsert_sales_versions(models(spark, sf_dir).landed_sales)


def fact_sales_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return stored(spark, sf_dir, dlv.fact_sales_current(m.landed_sales, m.stg_loadshedding), "fact_sales_current")


def duplicate_sale_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dlv.duplicate_sale_ids(models(spark, sf_dir).landed_sales)


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dlv.late_arrival_profile(models(spark, sf_dir).landed_sales)


# -- quality audits ------------------------------------------------------------

def duplicate_dimension_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return qc.duplicate_dimension_ids(m.dim_products, m.dim_stores)


def orphan_sale_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.orphan_sale_keys(m.fact_sales, m.dim_stores, m.dim_products)


def unexpected_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.unexpected_stages(models(spark, sf_dir).fact_sales)


# -- revenue reports -----------------------------------------------------------

def revenue_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.revenue_kpis(models(spark, sf_dir).fact_sales)


def sliced_revenue_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.sliced_revenue_kpis(m.fact_sales, m.dim_stores)


def monthly_revenue_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.monthly_revenue_by_year(models(spark, sf_dir).fact_sales)


def revenue_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.revenue_by_store(m.fact_sales, m.dim_stores)


def best_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.best_store(m.fact_sales, m.dim_stores)


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.top_products(m.fact_sales, m.dim_products)


def revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.revenue_by_category(m.fact_sales, m.dim_products)


def product_margin_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.product_margin_table(models(spark, sf_dir).dim_products)


def highest_margin_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.highest_margin_product(models(spark, sf_dir).dim_products)


def margin_tier_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.margin_tier_revenue(m.fact_sales, m.dim_products)


def revenue_by_region_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.revenue_by_region_year(m.fact_sales, m.dim_stores)


def province_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.province_monthly_revenue(m.fact_sales, m.dim_stores)


def category_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return rep.category_monthly_revenue(m.fact_sales, m.dim_products)


def top_stores_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.top_stores_per_month(models(spark, sf_dir).fact_sales)


def store_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.store_daily_revenue(models(spark, sf_dir).fact_sales)


def store_revenue_by_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.store_revenue_by_severity(models(spark, sf_dir).fact_sales)


def severity_revenue_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.severity_revenue_share(models(spark, sf_dir).fact_sales)


def weekday_revenue_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.weekday_revenue_profile(models(spark, sf_dir).fact_sales)


def yoy_monthly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rep.yoy_monthly_growth(models(spark, sf_dir).fact_sales)


# -- outage impact ---------------------------------------------------------------

def daily_revenue_vs_outage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.daily_revenue_vs_outage(models(spark, sf_dir).fact_sales)


def avg_revenue_by_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.avg_revenue_by_stage(models(spark, sf_dir).fact_sales)


def monthly_revenue_with_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.monthly_revenue_with_stage(models(spark, sf_dir).fact_sales)


def high_stage_revenue_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.high_stage_revenue_gap(models(spark, sf_dir).fact_sales)


def revenue_drop_by_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.revenue_drop_by_stage(models(spark, sf_dir).fact_sales)


def store_outage_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.store_outage_impact(models(spark, sf_dir).fact_sales)


def product_outage_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.product_outage_sensitivity(models(spark, sf_dir).fact_sales)


def stage_revenue_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.stage_revenue_regression(models(spark, sf_dir).fact_sales)


def approx_monthly_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return apx.approx_monthly_transactions(models(spark, sf_dir).fact_sales)


def approx_product_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    return apx.approx_product_reach(models(spark, sf_dir).fact_sales)


def approx_daily_revenue_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return apx.approx_daily_revenue_quantiles(models(spark, sf_dir).fact_sales)


# -- calendar ------------------------------------------------------------------------

def expand_outage_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, sf_dir)
    return cal.expand_outage_schedule(spark, raw.outage_months, raw.stage_adjustments)


def calendar_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cal.calendar_coverage(spark, models(spark, sf_dir).stg_loadshedding)


def calendar_plan_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, sf_dir)
    schedule = cal.expand_outage_schedule(spark, raw.outage_months, raw.stage_adjustments)
    return cal.calendar_plan_mismatches(models(spark, sf_dir).stg_loadshedding, schedule)


def worst_outage_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cal.worst_outage_period(models(spark, sf_dir).stg_loadshedding)


def outage_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cal.outage_streaks(models(spark, sf_dir).stg_loadshedding)


# -- stored runs -------------------------------------------------------------------

def ingest_raw_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the four feeds into this job's warehouse; returns the stored run summary."""
    wh = job_warehouse(spark, sf_dir, "ingest_raw_datasets")
    landing.land_raw_datasets(read_raw_tables(spark, sf_dir), wh, FIXED_LOADED_AT)
    return wh.read(landing.SUMMARY_TABLE).select("dataset", "status", "rows_in", "rows_out", "error")


def landed_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "landed_row_counts")
    run = landing.land_raw_datasets(read_raw_tables(spark, sf_dir), wh, FIXED_LOADED_AT)
    return landing.landed_row_counts(wh, run)


def build_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "build_models")
    run = landing.land_raw_datasets(read_raw_tables(spark, sf_dir), wh, FIXED_LOADED_AT)
    return refresh.build_models(wh, run)


def data_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "data_dictionary")
    refresh.build_models(wh, landing.land_raw_datasets(read_raw_tables(spark, sf_dir), wh, FIXED_LOADED_AT))
    return refresh.data_dictionary(spark)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "quality_report")
    run = landing.land_raw_datasets(read_raw_tables(spark, sf_dir), wh, FIXED_LOADED_AT)
    refresh.build_models(wh, run)
    return refresh.run_quality_report(wh)


def export_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "export_marts")
    run = landing.land_raw_datasets(read_raw_tables(spark, sf_dir), wh, FIXED_LOADED_AT)
    refresh.build_models(wh, run)
    return refresh.export_marts(wh, wh.path("exports"))


def end_to_end_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "end_to_end_refresh")
    return refresh.end_to_end_refresh(read_raw_tables(spark, sf_dir), wh, wh.path("exports"), FIXED_LOADED_AT)


def upsert_sales_versions_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all landed deliveries into this job's current-sales table."""
    wh = job_warehouse(spark, sf_dir, "upsert_sales_versions", fresh=True)
    table = incremental.CurrentSalesTable(wh)
    table.merge(models(spark, sf_dir).landed_sales)
    return table.current()


def refresh_monthly_mart_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process deliveries quarter by quarter of arrival, refreshing only the
    store-months each quarter touches; returns the maintained mart. Sales are
    landed by quarter first, so that each refresh reads only its own."""
    wh = job_warehouse(spark, sf_dir, "refresh_monthly_mart_incremental", fresh=True)
    m = models(spark, sf_dir)
    agg = incremental.IncrementalAggregate(wh, incremental.MONTHLY_MART)
    arrival = F.year("received_at") * 10 + F.quarter("received_at")
    with refresh.open_files(spark, QUARTERS_AT_ONCE):
        wh.replace(m.landed_sales.withColumn("arrival_quarter", arrival), "landed_sales", ("arrival_quarter",))
    landed = wh.read("landed_sales")
    # One entry per quarter of arrival: bounded by the time span, not by rows.
    quarters = [r[0] for r in landed.select("arrival_quarter").distinct().orderBy("arrival_quarter").collect()]
    for quarter in quarters:
        agg.refresh(landed.where(F.col("arrival_quarter") == quarter).drop("arrival_quarter"), m.stg_loadshedding)
    return agg.table()


# -- feed monitoring -------------------------------------------------------------------

def reject_reasons_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ing.reject_reasons_by_month(read_raw_tables(spark, sf_dir).sales)


def feed_delivery_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dlv.feed_delivery_profile(read_raw_tables(spark, sf_dir).sales)


def outage_hour_revenue_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.outage_hour_revenue_curve(models(spark, sf_dir).fact_sales)


def store_resilience_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.store_resilience_rank(models(spark, sf_dir).fact_sales)


def outage_recovery_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return out.outage_recovery_profile(m.fact_sales, m.stg_loadshedding)


def weekend_outage_interaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.weekend_outage_interaction(models(spark, sf_dir).fact_sales)


def outage_lost_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return out.outage_lost_revenue(models(spark, sf_dir).fact_sales)


def store_trading_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return out.store_trading_gaps(m.stg_sales, m.stg_loadshedding)


def province_outage_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return out.province_outage_exposure(m.fact_sales, m.dim_stores)


def monthly_revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = models(spark, sf_dir)
    return bridge.monthly_revenue_bridge(m.landed_sales, m.stg_loadshedding)


def repair_rejected_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store repaired sales as a table and leave the others in quarantine."""
    wh = job_warehouse(spark, sf_dir, "repair_rejected_sales")
    repaired, left = repairs.repair_rejected_sales(read_raw_tables(spark, sf_dir).sales, FIXED_LOADED_AT)
    for df, name in ((repaired, "repaired_sales"), (left, landing.REJECTS_TABLE)):
        wh.replace(df, name)
        wh.publish(name)
    return wh.read("repaired_sales")


def forecast_store_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every store's transactions a day for the last year of the outage plan."""
    raw = read_raw_tables(spark, sf_dir)
    schedule = cal.expand_outage_schedule(spark, raw.outage_months, raw.stage_adjustments)
    return forecast.forecast_store_transactions(models(spark, sf_dir).stg_sales, schedule)


# -- past prices, summaries and lasting checks ----------------------------------------------

def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the price periods of all products as a table that sales can be joined to."""
    return stored(spark, sf_dir, history.product_price_history(models(spark, sf_dir).stg_sales), "product_price_history")


def price_sales_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price sale lines from the stored price periods."""
    return history.price_sales_by_day(models(spark, sf_dir).stg_sales, product_price_history(spark, sf_dir))


def recover_missing_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.recover_missing_costs(models(spark, sf_dir).stg_sales)


def province_trailing_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the summary per store and month and answer from it."""
    m = models(spark, sf_dir)
    summary = stored(spark, sf_dir, summaries.summarise_store_months(m.fact_sales), "store_month_summary")
    return summaries.province_trailing_months(summary, m.dim_stores)


def store_outage_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return confidence.store_outage_confidence(models(spark, sf_dir).fact_sales)


def quality_report_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the sales that arrived since the last run and report all days."""
    checks = arrivals.LandedSalesChecks(job_warehouse(spark, sf_dir, "landed_sales_checks"))
    checks.update(checks.not_before_last_arrival(models(spark, sf_dir).landed_sales))
    return checks.report()

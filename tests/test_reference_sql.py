"""Every query against its DuckDB reference SQL, on the smallest tables and on
the odd-rows copy (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from gridmart.operators import bridge
from gridmart.operators import calendar as cal
from gridmart.operators import deliveries as dlv
from gridmart.operators import history
from gridmart.operators import ingest as ing
from gridmart.operators import marts
from gridmart.operators import outage as out
from gridmart.operators import pricing as prc
from gridmart.operators import quality as qc
from gridmart.operators import reports as rep
from gridmart.operators import staging as stg
from gridmart.plans import arrivals, jobs, landing, refresh
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = {
    "ingest_sales": (jobs.ingest_sales, ing.INGEST_SALES_SQL),
    "ingest_products": (jobs.ingest_products, ing.INGEST_PRODUCTS_SQL),
    "ingest_stores": (jobs.ingest_stores, ing.INGEST_STORES_SQL),
    "ingest_outage_calendar": (jobs.ingest_outage_calendar, ing.INGEST_OUTAGE_CALENDAR_SQL),
    "sales_rejects": (jobs.sales_rejects, ing.SALES_REJECTS_SQL),
    "stg_sales": (jobs.stg_sales, stg.STG_SALES_SQL),
    "stg_products": (jobs.stg_products, stg.STG_PRODUCTS_SQL),
    "stg_stores": (jobs.stg_stores, stg.STG_STORES_SQL),
    "stg_loadshedding": (jobs.stg_loadshedding, stg.STG_LOADSHEDDING_SQL),
    "dim_products": (jobs.dim_products, marts.DIM_PRODUCTS_SQL),
    "dim_stores": (jobs.dim_stores, marts.DIM_STORES_SQL),
    "fact_sales": (jobs.fact_sales, marts.FACT_SALES_SQL),
    "mart_monthly_revenue": (jobs.mart_monthly_revenue, marts.MART_MONTHLY_REVENUE_SQL),
    "sales_star": (jobs.sales_star, marts.SALES_STAR_SQL),
    "price_sales": (jobs.price_sales, prc.PRICE_SALES_SQL),
    "price_mismatch_sales": (jobs.price_mismatch_sales, prc.PRICE_MISMATCH_SALES_SQL),
    "upsert_sales_versions": (jobs.upsert_sales_versions, dlv.UPSERT_SALES_VERSIONS_SQL),
    "fact_sales_current": (jobs.fact_sales_current, dlv.FACT_SALES_CURRENT_SQL),
    "duplicate_sale_ids": (jobs.duplicate_sale_ids, dlv.DUPLICATE_SALE_IDS_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, dlv.LATE_ARRIVAL_PROFILE_SQL),
    "duplicate_dimension_ids": (jobs.duplicate_dimension_ids, qc.DUPLICATE_DIMENSION_IDS_SQL),
    "orphan_sale_keys": (jobs.orphan_sale_keys, rep.ORPHAN_SALE_KEYS_SQL),
    "unexpected_stages": (jobs.unexpected_stages, rep.UNEXPECTED_STAGES_SQL),
    "revenue_kpis": (jobs.revenue_kpis, rep.REVENUE_KPIS_SQL),
    "sliced_revenue_kpis": (jobs.sliced_revenue_kpis, rep.SLICED_REVENUE_KPIS_SQL),
    "monthly_revenue_by_year": (jobs.monthly_revenue_by_year, rep.MONTHLY_REVENUE_BY_YEAR_SQL),
    "revenue_by_store": (jobs.revenue_by_store, rep.REVENUE_BY_STORE_SQL),
    "best_store": (jobs.best_store, rep.BEST_STORE_SQL),
    "top_products": (jobs.top_products, rep.TOP_PRODUCTS_SQL),
    "revenue_by_category": (jobs.revenue_by_category, rep.REVENUE_BY_CATEGORY_SQL),
    "product_margin_table": (jobs.product_margin_table, rep.PRODUCT_MARGIN_TABLE_SQL),
    "highest_margin_product": (jobs.highest_margin_product, rep.HIGHEST_MARGIN_PRODUCT_SQL),
    "margin_tier_revenue": (jobs.margin_tier_revenue, rep.MARGIN_TIER_REVENUE_SQL),
    "revenue_by_region_year": (jobs.revenue_by_region_year, rep.REVENUE_BY_REGION_YEAR_SQL),
    "province_monthly_revenue": (jobs.province_monthly_revenue, rep.PROVINCE_MONTHLY_REVENUE_SQL),
    "category_monthly_revenue": (jobs.category_monthly_revenue, rep.CATEGORY_MONTHLY_REVENUE_SQL),
    "top_stores_per_month": (jobs.top_stores_per_month, rep.TOP_STORES_PER_MONTH_SQL),
    "store_daily_revenue": (jobs.store_daily_revenue, rep.STORE_DAILY_REVENUE_SQL),
    "store_revenue_by_severity": (jobs.store_revenue_by_severity, rep.STORE_REVENUE_BY_SEVERITY_SQL),
    "severity_revenue_share": (jobs.severity_revenue_share, rep.SEVERITY_REVENUE_SHARE_SQL),
    "weekday_revenue_profile": (jobs.weekday_revenue_profile, rep.WEEKDAY_REVENUE_PROFILE_SQL),
    "yoy_monthly_growth": (jobs.yoy_monthly_growth, rep.YOY_MONTHLY_GROWTH_SQL),
    "daily_revenue_vs_outage": (jobs.daily_revenue_vs_outage, out.DAILY_REVENUE_VS_OUTAGE_SQL),
    "avg_revenue_by_stage": (jobs.avg_revenue_by_stage, out.AVG_REVENUE_BY_STAGE_SQL),
    "monthly_revenue_with_stage": (jobs.monthly_revenue_with_stage, out.MONTHLY_REVENUE_WITH_STAGE_SQL),
    "high_stage_revenue_gap": (jobs.high_stage_revenue_gap, out.HIGH_STAGE_REVENUE_GAP_SQL),
    "revenue_drop_by_stage": (jobs.revenue_drop_by_stage, out.REVENUE_DROP_BY_STAGE_SQL),
    "store_outage_impact": (jobs.store_outage_impact, out.STORE_OUTAGE_IMPACT_SQL),
    "product_outage_sensitivity": (jobs.product_outage_sensitivity, out.PRODUCT_OUTAGE_SENSITIVITY_SQL),
    "stage_revenue_regression": (jobs.stage_revenue_regression, out.STAGE_REVENUE_REGRESSION_SQL),
    "expand_outage_schedule": (jobs.expand_outage_schedule, cal.EXPAND_OUTAGE_SCHEDULE_SQL),
    "calendar_coverage": (jobs.calendar_coverage, cal.CALENDAR_COVERAGE_SQL),
    "calendar_plan_mismatches": (jobs.calendar_plan_mismatches, cal.CALENDAR_PLAN_MISMATCHES_SQL),
    "worst_outage_period": (jobs.worst_outage_period, cal.WORST_OUTAGE_PERIOD_SQL),
    "outage_streaks": (jobs.outage_streaks, cal.OUTAGE_STREAKS_SQL),
    "ingest_raw_datasets": (jobs.ingest_raw_datasets, landing.INGEST_RAW_DATASETS_SQL),
    "landed_row_counts": (jobs.landed_row_counts, landing.LANDED_ROW_COUNTS_SQL),
    "build_models": (jobs.build_models, refresh.BUILD_MODELS_SQL),
    "quality_report": (jobs.quality_report, qc.QUALITY_REPORT_SQL),
    "export_marts": (jobs.export_marts, refresh.EXPORT_MARTS_SQL),
    "end_to_end_refresh": (jobs.end_to_end_refresh, marts.MART_MONTHLY_REVENUE_SQL),
    "upsert_sales_versions_table": (jobs.upsert_sales_versions_table, dlv.UPSERT_SALES_VERSIONS_SQL),
    "reject_reasons_by_month": (jobs.reject_reasons_by_month, ing.REJECT_REASONS_BY_MONTH_SQL),
    "outage_hour_revenue_curve": (jobs.outage_hour_revenue_curve, out.OUTAGE_HOUR_REVENUE_CURVE_SQL),
    "store_resilience_rank": (jobs.store_resilience_rank, out.STORE_RESILIENCE_RANK_SQL),
    "outage_recovery_profile": (jobs.outage_recovery_profile, out.OUTAGE_RECOVERY_PROFILE_SQL),
    "weekend_outage_interaction": (jobs.weekend_outage_interaction, out.WEEKEND_OUTAGE_INTERACTION_SQL),
    "outage_lost_revenue": (jobs.outage_lost_revenue, out.OUTAGE_LOST_REVENUE_SQL),
    "store_trading_gaps": (jobs.store_trading_gaps, out.STORE_TRADING_GAPS_SQL),
    "province_outage_exposure": (jobs.province_outage_exposure, out.PROVINCE_OUTAGE_EXPOSURE_SQL),
    "monthly_revenue_bridge": (jobs.monthly_revenue_bridge, bridge.MONTHLY_REVENUE_BRIDGE_SQL),
    "feed_delivery_profile": (jobs.feed_delivery_profile, dlv.FEED_DELIVERY_PROFILE_SQL),
    "product_price_history": (jobs.product_price_history, history.PRODUCT_PRICE_HISTORY_SQL),
    "price_sales_by_day": (jobs.price_sales_by_day, history.PRICE_SALES_BY_DAY_SQL),
    "recover_missing_costs": (jobs.recover_missing_costs, history.RECOVER_MISSING_COSTS_SQL),
    "quality_report_incremental": (jobs.quality_report_incremental, arrivals.LANDED_SALES_CHECKS_SQL),
}

ODD_CASES = [
    "ingest_sales", "sales_rejects", "stg_sales", "stg_products", "stg_stores", "stg_loadshedding",
    "fact_sales", "mart_monthly_revenue", "sales_star", "upsert_sales_versions", "fact_sales_current",
    "duplicate_sale_ids", "duplicate_dimension_ids", "orphan_sale_keys", "revenue_by_store",
    "top_products", "revenue_by_category", "province_monthly_revenue", "calendar_coverage",
    "calendar_plan_mismatches", "outage_streaks", "quality_report", "store_outage_impact",
    "reject_reasons_by_month", "feed_delivery_profile", "outage_hour_revenue_curve", "store_resilience_rank",
    "outage_recovery_profile", "outage_lost_revenue", "store_trading_gaps",
    "province_outage_exposure", "monthly_revenue_bridge", "product_price_history", "price_sales_by_day",
    "recover_missing_costs", "quality_report_incremental",
]


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return duck_for(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, duck_small, name):
    job, sql = CASES[name]
    got = job(spark, small_dir).collect()
    expected = duck_small.execute(sql).fetchall()
    assert_same_rows(got, expected, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    got = job(spark, odd_dir).collect()
    expected = duck_for(odd_dir).execute(sql).fetchall()
    assert_same_rows(got, expected, name)


def test_ordered_outputs_keep_their_order(spark, small_dir, duck_small):
    got = [tuple(r) for r in jobs.mart_monthly_revenue(spark, small_dir).select("sale_year", "sale_month", "store_id").collect()]
    assert got == sorted(got, key=lambda r: (r[0], r[1], r[2] is None, r[2] or ""))
    table = jobs.product_margin_table(spark, small_dir).collect()
    pcts = [r["margin_pct"] for r in table if r["margin_pct"] is not None]
    assert pcts == sorted(pcts, reverse=True)
    assert all(r["margin_pct"] is None for r in table[len(pcts):])

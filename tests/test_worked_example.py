"""The dirty worked example, end to end, against hand-derived results.

All rows below are made up for the test: ids, names, prices and dates are
invented, and the dirt (padding, a blank id, NaN, an impossible date, a
repeated id) is deliberate.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from gridmart.operators import ingest as ing
from gridmart.operators import outage, quality, reports
from gridmart.plans.models import ModelSet
from gridmart.schemas import RAW_CALENDAR, RAW_PRODUCTS, RAW_SALES, RAW_STORES
from gridmart.sources.files import read_csv

SALES_CSV = """sale_id,date,store_id,product_id,quantity,unit_price,unit_cost,revenue,cogs
T01,2024-01-05,S1,K1,2,10.00,6.00,20.00,12.00
T02,2024-01-05, s1 ,k2,1,20.00,15.00,20.00,15.00
T03,2024-01-06,S1,K1,3,10.00,6.00,30.00,18.00
T04,2024-01-07,S1,K3,1,50.00,45.00,50.00,45.00
T05,2024-01-08,S2,K2,4,20.00,15.00,80.00,60.00
T05,2024-01-08,S2,K2,1,20.00,15.00,20.00,15.00
T06,2024-02-29,S2,K9,1,10.00,6.00,10.00,
T07,2024-02-30,S1,K1,1,10.00,6.00,10.00,6.00
T08,2024-01-05,S1,K1,0,10.00,6.00,0.00,0.00
T09,2024-01-05,,K1,1,10.00,6.00,10.00,6.00
T10,2024-01-05,S1,K1,1,10.00,6.00,NaN,6.00
"""

CALENDAR_CSV = """date,stage,hours_without_power,scheduled
2024-01-05,4,8,True
2024-01-06,0,0,False
2024-01-07,6,12,True
2024-02-29,2,4,True
2024-03-01,,0,False
"""

PRODUCTS_CSV = """product_id,name,category,cost,price
K1,Candles,Home,6.00,10.00
k2,"Rice, ""long"" grain",Food,15.00,20.00
K3,Torch,Home,45.00,50.00
K4,Inverter,Home,600.04,1000.00
K5,Sample,Food,0,5.00
"""

STORES_CSV = """store_id,name,city,province
S1,Alpha,Polokwane,Limpopo
S2,Beta,Benoni,gauteng
S3,Gamma,Welkom," Free State "
S4,Delta,Newcastle,KwaZulu-Natal
S5,Epsilon,Upington,Northern Cape
S6,,George,Western Cape
"""

LOADED_AT = datetime(2024, 3, 2, 6, 0, 0)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked_example")
    raw = {}
    for name, text, schema in (
        ("sales", SALES_CSV, RAW_SALES),
        ("loadshedding", CALENDAR_CSV, RAW_CALENDAR),
        ("products", PRODUCTS_CSV, RAW_PRODUCTS),
        ("stores", STORES_CSV, RAW_STORES),
    ):
        path = folder / f"{name}.csv"
        path.write_text(text)
        raw[name] = read_csv(spark, str(path), schema)
    models = ModelSet(
        landed_sales=ing.ingest_sales(raw["sales"], LOADED_AT),
        landed_products=ing.ingest_products(raw["products"], LOADED_AT),
        landed_stores=ing.ingest_stores(raw["stores"], LOADED_AT),
        landed_loadshedding=ing.ingest_outage_calendar(raw["loadshedding"], LOADED_AT),
    )
    return raw, models


def test_row_counts_through_the_layers(example):
    raw, m = example
    assert raw["sales"].count() == 11
    assert m.landed_sales.count() == 8
    assert m.stg_sales.count() == 7
    assert m.landed_loadshedding.count() == 4
    assert m.landed_products.count() == 4
    assert m.landed_stores.count() == 5


def test_labels(example):
    _, m = example
    sev = {r["loadshed_date"].isoformat(): r["severity_label"] for r in m.stg_loadshedding.collect()}
    assert sev == {"2024-01-05": "Medium", "2024-01-06": "None", "2024-01-07": "High", "2024-02-29": "Low"}
    tiers = {r["product_id"]: (r["margin_pct"], r["margin_tier"]) for r in m.dim_products.collect()}
    assert tiers == {
        "K1": (Decimal("40.00"), "High Margin"),
        "K2": (Decimal("25.00"), "Medium Margin"),
        "K3": (Decimal("10.00"), "Low Margin"),
        "K4": (Decimal("40.00"), "High Margin"),
    }
    regions = {r["store_id"]: r["region"] for r in m.dim_stores.collect()}
    assert regions == {"S1": "North", "S2": "Unknown", "S3": "Central", "S4": "East", "S5": "South"}
    names = {r["product_id"]: r["product_name"] for r in m.dim_products.collect()}
    assert names["K2"] == 'Rice, "long" grain'


def test_monthly_mart(example):
    _, m = example
    rows = [tuple(r) for r in m.mart_monthly_revenue.collect()]
    d = Decimal
    assert rows == [
        (2024, 1, "January", "S1", 4, 7, d("120.00"), d("90.00"), d("30.00"), 25.0, 3.5, 28, 3, d("80.00"), d("40.00")),
        (2024, 1, "January", "S2", 1, 5, d("100.00"), d("75.00"), d("25.00"), 25.0, 0.0, 0, 0, d("0.00"), d("100.00")),
        (2024, 2, "February", "S2", 1, 1, d("10.00"), None, None, None, 2.0, 4, 1, d("0.00"), d("10.00")),
    ]


def test_quality_report_flags_four_checks(example):
    _, m = example
    tables = {
        "landed_sales": m.landed_sales, "landed_products": m.landed_products, "landed_stores": m.landed_stores,
        "landed_loadshedding": m.landed_loadshedding, "fact_sales": m.fact_sales,
        "dim_products": m.dim_products, "dim_stores": m.dim_stores, "mart_monthly_revenue": m.mart_monthly_revenue,
    }
    report = quality.quality_report(tables).collect()
    assert len(report) == 22
    failed = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in report if not r["passed"]}
    assert failed == {
        ("landed_sales", "sale_id", "unique"): 1,
        ("landed_sales", "date", "not_null"): 1,
        ("fact_sales", "sale_id", "unique"): 1,
        ("mart_monthly_revenue", "gross_margin_pct", "not_null"): 1,
    }


def test_reports(example):
    _, m = example
    kpi = reports.revenue_kpis(m.fact_sales).first()
    assert (kpi["total_revenue"], kpi["total_transactions"], kpi["gross_margin_pct"]) == (Decimal("230.00"), 6, 23.91)
    jan = [r for r in outage.monthly_revenue_with_stage(m.fact_sales).collect() if r["sale_month"] == 1][0]
    assert (jan["revenue"], jan["avg_daily_stage"], jan["outage_days"], jan["outage_hours"]) == (
        Decimal("220.00"), 2.5, 2, 20)
    gap = outage.high_stage_revenue_gap(m.fact_sales).first()
    assert gap["high_stage_avg"] == 45.0 and gap["no_outage_avg"] == 65.0 and gap["difference"] == -20.0
    assert round(gap["pct_change"], 2) == -30.77
    cats = {r["category"]: r["revenue"] for r in reports.revenue_by_category(m.fact_sales, m.dim_products).collect()}
    assert cats == {"Food": Decimal("120.00"), "Home": Decimal("100.00"), None: Decimal("10.00")}


def test_rejects_and_staging_partition_the_raw_rows(example):
    raw, m = example
    rejects = ing.sales_rejects(raw["sales"])
    reasons = {r["sale_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {"T07": "bad_date", "T08": "bad_quantity", "T09": "null_store_id", "T10": "bad_revenue"}
    assert rejects.count() + m.stg_sales.count() == raw["sales"].count()


def test_missing_required_column_fails_the_dataset(example):
    raw, _ = example
    with pytest.raises(ing.MissingColumnsError, match="revenue"):
        ing.ingest_sales(raw["sales"].drop("revenue"), LOADED_AT)


def test_landing_steps_compose_to_ingest(example):
    raw, _ = example
    sales = raw["sales"]
    steps = ing.add_lineage(
        ing.normalize_dates(ing.strip_strings(ing.keep_positive(
            ing.drop_nulls(sales, ("sale_id", "date", "store_id", "product_id")),
            ("quantity", "unit_price", "revenue")))),
        "sales.csv", LOADED_AT,
    )
    assert sorted(map(tuple, steps.collect())) == sorted(map(tuple, ing.ingest_sales(sales, LOADED_AT).collect()))


def test_failing_rows_of_each_check(example):
    _, m = example
    assert [r["sale_id"] for r in quality.check_unique(m.landed_sales, "sale_id").collect()] == ["T05"]
    assert quality.check_not_null(m.landed_sales, "date").count() == 1
    assert quality.check_accepted_values(m.fact_sales, "loadshed_stage", range(0, 7)).count() == 0

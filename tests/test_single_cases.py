"""Single edge cases of landing and staging, on small CSV inputs made up for
the test (invented ids, prices and dates; the dirt is deliberate)."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridmart.operators import ingest as ing
from gridmart.operators import marts, quality, staging
from gridmart.schemas import FACT_SALES_COLUMNS, MART_MONTHLY_COLUMNS, RAW_CALENDAR, RAW_PRODUCTS, RAW_SALES
from gridmart.sources.files import read_csv

LOADED_AT = datetime(2024, 3, 2, 6, 0, 0)
HEADER = "sale_id,date,store_id,product_id,quantity,unit_price,unit_cost,revenue,cogs\n"
CALENDAR = "date,stage,hours_without_power,scheduled\n2024-01-05,7,14,True\n2024-01-06,-1,0,False\n2024-01-07,,0,False\n"


def _csv(spark, tmp_path, name, text, schema):
    path = tmp_path / name
    path.write_text(text)
    return read_csv(spark, str(path), schema)


def _models(spark, tmp_path, sales_text, calendar_text=CALENDAR):
    sales = _csv(spark, tmp_path, "sales.csv", sales_text, RAW_SALES)
    cal = _csv(spark, tmp_path, "cal.csv", calendar_text, RAW_CALENDAR)
    stg_cal = staging.stg_loadshedding(ing.ingest_outage_calendar(cal, LOADED_AT))
    fact = marts.fact_sales(staging.stage_sales_rows(ing.ingest_sales(sales, LOADED_AT)), stg_cal)
    return sales, stg_cal, fact


def test_header_only_file_gives_empty_models_with_full_schemas(spark, tmp_path):
    _, _, fact = _models(spark, tmp_path, HEADER)
    mart = marts.mart_monthly_revenue(fact)
    assert fact.count() == 0 and mart.count() == 0
    assert tuple(fact.columns) == FACT_SALES_COLUMNS and tuple(mart.columns) == MART_MONTHLY_COLUMNS


def test_reordered_and_extra_columns_stage_the_same(spark, tmp_path):
    row = "T1,2024-01-05,S1,K1,2,10.00,6.00,20.00,12.00\n"
    plain = _csv(spark, tmp_path, "a.csv", HEADER + row, RAW_SALES)
    moved = _csv(spark, tmp_path, "b.csv",
                 "note,revenue,cogs,sale_id,date,store_id,product_id,quantity,unit_price,unit_cost\n"
                 "x,20.00,12.00,T1,2024-01-05,S1,K1,2,10.00,6.00\n", RAW_SALES)
    a = staging.stg_sales(ing.ingest_sales(plain, LOADED_AT)).collect()
    b = staging.stg_sales(ing.ingest_sales(moved, LOADED_AT)).collect()
    assert a == b and len(a) == 1


def test_text_in_a_measure_drops_only_that_row(spark, tmp_path):
    sales = _csv(spark, tmp_path, "s.csv", HEADER + "T1,2024-01-05,S1,K1,abc,10.00,6.00,20.00,12.00\n"
                                            "T2,2024-01-05,S1,K1,1,10.00,6.00,10.00,6.00\n", RAW_SALES)
    landed = ing.ingest_sales(sales, LOADED_AT)
    assert [r["sale_id"] for r in landed.collect()] == ["T2"]
    assert [r["reason"] for r in ing.sales_rejects(sales).collect()] == ["bad_quantity"]


def test_quantities_round_half_to_even(spark, tmp_path):
    rows = "".join(f"T{i},2024-01-05,S1,K1,{q},10.00,6.00,{q * 10:.2f},6.00\n" for i, q in enumerate((2.5, 2.7, 3.5)))
    _, _, fact = _models(spark, tmp_path, HEADER + rows)
    assert sorted(r["quantity"] for r in fact.collect()) == [2, 3, 4]


def test_out_of_range_stages_label_and_fail_the_check(spark, tmp_path):
    _, stg_cal, fact = _models(spark, tmp_path, HEADER + "T1,2024-01-05,S1,K1,1,10.00,6.00,10.00,6.00\n")
    labels = {r["loadshed_date"].day: (r["stage"], r["severity_label"]) for r in stg_cal.collect()}
    assert labels == {5: (7, "High"), 6: (-1, "Low")}  # the row with no stage is not landed
    failing = quality.check_accepted_values(fact, "loadshed_stage", range(0, 7)).collect()
    assert [(r["loadshed_stage"], r["rows"]) for r in failing] == [(7, 1)]


def test_margin_outside_its_type_is_an_error(spark, tmp_path):
    products = _csv(spark, tmp_path, "p.csv", "product_id,name,category,cost,price\nK1,Odd,Home,110,10\n", RAW_PRODUCTS)
    with pytest.raises(Exception, match="margin_pct"):
        staging.stg_products(ing.ingest_products(products, LOADED_AT)).collect()


def test_a_date_listed_twice_doubles_sums_not_transactions(spark, tmp_path):
    twice = "date,stage,hours_without_power,scheduled\n2024-01-05,2,4,True\n2024-01-05,2,4,True\n"
    _, _, fact = _models(spark, tmp_path, HEADER + "T1,2024-01-05,S1,K1,1,10.00,6.00,10.00,6.00\n", twice)
    row = marts.mart_monthly_revenue(fact).first()
    assert (row["total_transactions"], float(row["total_revenue"]), row["total_loadshed_hours"]) == (1, 20.0, 8)
    assert fact.agg(F.count(F.lit(1))).first()[0] == 2

"""Plans whose work and memory must stay small for each row of a task."""

from __future__ import annotations

import contextlib
import datetime
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridmart.functions.text import WHITESPACE, clean_text, strip_text
from gridmart.operators import deliveries, marts, reports, staging
from gridmart.plans import jobs
from gridmart.plans.incremental import MONTHLY_MART, STORE_DAILY_REVENUE, CurrentSalesTable, IncrementalAggregate
from gridmart.plans.refresh import OPEN_FILES_CONF
from gridmart.sources.warehouse import Warehouse

LANDED = ("sale_id string, date date, store_id string, product_id string, quantity double, unit_price double, "
          "unit_cost double, revenue double, cogs double, source_file string, received_at timestamp")
DAY = datetime.date(2024, 3, 1)
# Invented sales: T1 came twice with other quantities, T2 twice alike, T3 once, and one has no id.
SALES = [(i, DAY, "S1", "P1", q, 10.0, 6.0, q * 10, q * 6, f, datetime.datetime(2024, 3, d))
         for i, q, f, d in (("T1", 1.0, "a", 2), ("T1", 2.0, "b", 3), ("T2", 1.0, "a", 2), ("T2", 1.0, "a", 2), ("T3", 1.0, "a", 2), (None, 1.0, "a", 2))]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(SALES, LANDED)


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame(
        [(DAY, 2, 4, True, "Low")], "loadshed_date date, stage int, hours_without_power int, is_scheduled boolean, severity_label string")


@pytest.fixture(scope="module")
def fact(landed, calendar):
    return marts.fact_sales(staging.stage_sales_rows(landed), calendar)


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_amounts_are_converted_once_a_row(landed):
    staged = staging.stage_sales_rows(landed)
    assert plan(staged).count("revenue does not fit decimal") == 1
    assert {str(r["gross_profit"]) for r in staged.collect()} == {"4.00", "8.00"}


def test_only_unusual_text_is_compared_with_all_whitespace(spark):
    texts = ["", "a", "ab", " ", " x　", "x\t", "é", "~!", "a b", None, "\x7fq"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert "CASE WHEN" in plan(df.select(strip_text("t")))
    found = df.select("t", strip_text("t").alias("s"), clean_text("t").alias("c")).collect()
    assert all(r["s"] == (None if r["t"] is None else r["t"].strip(WHITESPACE)) and r["c"] == (r["s"] or None) for r in found)


def test_only_rows_of_repeated_ids_are_compared(landed):
    found = deliveries.duplicate_sale_ids(landed)
    assert "LeftSemi" in plan(found)
    assert sorted(map(tuple, found.collect())) == [("T1", 2, 2, 2), ("T2", 2, 1, 1)]


@pytest.mark.parametrize("report, column", [
    (marts.mart_monthly_revenue, "total_transactions"), (reports.store_daily_revenue, "transactions"), (reports.revenue_kpis, "total_transactions")])
def test_ids_are_counted_apart_from_other_measures(fact, report, column):
    found = report(fact)
    by_id = [line for line in plan(found).splitlines() if "Aggregate(keys=" in line and "sale_id" in line.split("functions=")[0]]
    assert by_id and all("functions=[]" in line for line in by_id)
    assert [r[column] for r in found.collect()] == [3]


def test_without_sales_nothing_is_counted(fact):
    none = fact.where("false")
    assert marts.mart_monthly_revenue(none).count() == 0
    assert tuple(reports.revenue_kpis(none).first()) == (None, 0, None)


def test_one_stored_batch_is_read_without_merging(spark, landed, tmp_path):
    table = CurrentSalesTable(Warehouse(spark, str(tmp_path)))
    table.merge(landed)
    assert "Exchange" not in plan(table.state())
    once = sorted(table.current().collect())
    table.merge(landed)
    assert sorted(table.current().collect()) == once


def test_arrived_batches_are_grouped_once_on_reading(spark, landed, tmp_path):
    table = CurrentSalesTable(Warehouse(spark, str(tmp_path)))
    expected = sorted(deliveries.upsert_sales_versions(landed).collect())
    later = landed.where("received_at > '2024-03-02'")
    for number, rows in enumerate((later, landed, landed)):
        table.add(rows, number)
    assert plan(table.state()).count("Exchange") == 1
    assert sorted(table.current().collect()) == expected
    assert table.compact() == 2
    table.add(later, 3)
    assert table.next_batch_id() == 4
    table.merge(landed)
    assert sorted(table.current().collect()) == expected


def test_store_days_are_recomputed_by_whole_months(spark, landed, calendar, tmp_path, monkeypatch):
    plans, replace = [], Warehouse.replace_partitions

    def recorded(self, df, *args):
        plans.append(plan(df))
        replace(self, df, *args)

    monkeypatch.setattr(Warehouse, "replace_partitions", recorded)
    days = IncrementalAggregate(Warehouse(spark, str(tmp_path)), STORE_DAILY_REVENUE)
    first = F.col("source_file") == "a"
    other = landed.where(~first).withColumn("store_id", F.lit("S2"))
    days.refresh(landed.where(first), calendar)
    days.refresh(other, calendar)
    assert len(plans) == 2 and all("FileScan parquet" in p and "LeftSemi" not in p for p in plans)
    assert [(r["store_id"], r["units"], r["transactions"]) for r in days.table().collect()] == [("S1", 4, 3), ("S2", 2, 1)]


def test_each_refresh_reads_only_its_quarter(spark, landed, calendar, tmp_path, monkeypatch):
    late = landed.withColumn("received_at", F.col("received_at") + F.expr("interval 4 months"))
    sales = landed.unionByName(late)
    batches, refresh = [], IncrementalAggregate.refresh

    def recorded(self, rows, *args, **kwargs):
        batches.append((rows.count(), plan(rows)))
        return refresh(self, rows, *args, **kwargs)

    monkeypatch.setattr(IncrementalAggregate, "refresh", recorded)
    monkeypatch.setattr(jobs, "models", lambda *_: SimpleNamespace(landed_sales=sales, stg_loadshedding=calendar))
    monkeypatch.setattr(jobs, "job_warehouse", lambda *_, **__: Warehouse(spark, str(tmp_path)))
    found = jobs.refresh_monthly_mart_incremental(spark, "").collect()
    assert [n for n, _ in batches] == [6, 6] and all("PartitionFilters: [isnotnull(arrival_quarter" in p for _, p in batches)
    assert [(r["total_transactions"], r["total_units_sold"]) for r in found] == [(3, 12)]


def test_staged_sales_of_few_months_are_written_unsorted(spark, landed, calendar, tmp_path, monkeypatch):
    open_files, write = {}, DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        open_files[path] = int(spark.conf.get(OPEN_FILES_CONF))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    IncrementalAggregate(Warehouse(spark, str(tmp_path)), MONTHLY_MART).refresh(landed, calendar)
    assert [n for path, n in open_files.items() if "/staged/" in path] == [8]
    assert int(spark.conf.get(OPEN_FILES_CONF)) == 0

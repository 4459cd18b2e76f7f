"""Landing runs, model builds and CSV exports in a scratch warehouse."""

from __future__ import annotations

import pytest

from gridmart.operators.ingest import FIXED_LOADED_AT
from gridmart.plans import jobs, landing, refresh
from gridmart.schemas import RAW_STORES
from gridmart.sources.files import read_csv, write_csv
from gridmart.sources.raw import read_raw_tables
from gridmart.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    run = landing.land_raw_datasets(read_raw_tables(spark, small_dir), wh, FIXED_LOADED_AT)
    counts = {r["model_name"]: r["row_count"] for r in refresh.build_models(wh, run).collect()}
    return wh, run, counts


def test_every_dataset_lands_and_counts_agree(spark, small_dir, built):
    wh, run, _ = built
    assert run.all_landed
    by_table = {r["table_name"]: r["row_count"] for r in landing.landed_row_counts(wh, run).collect()}
    assert by_table == {o.landed_table: o.rows_out for o in run.outcomes}
    sales = [o for o in run.outcomes if o.dataset == "sales"][0]
    assert sales.rows_in == read_raw_tables(spark, small_dir).sales.count()
    rejected = wh.read(landing.REJECTS_TABLE).count()
    assert rejected + jobs.stg_sales(spark, small_dir).count() == sales.rows_in


def test_stored_models_equal_lazy_models(spark, small_dir, built):
    wh, _, counts = built
    assert_same_rows(refresh.read_fact(wh).collect(), jobs.fact_sales(spark, small_dir).collect(), "fact")
    assert_same_rows(refresh.read_mart(wh).collect(), jobs.mart_monthly_revenue(spark, small_dir).collect(), "mart")
    assert counts["fact_sales"] == jobs.fact_sales(spark, small_dir).count()


def test_exports_read_back_equal(spark, built):
    wh, _, _ = built
    root = wh.path("exports")
    summary = {r["table_name"]: (r["status"], r["row_count"]) for r in refresh.export_marts(wh, root).collect()}
    assert all(status == "SUCCESS" for status, _ in summary.values())
    for name in refresh.MART_NAMES:
        model = refresh.read_fact(wh) if name == "fact_sales" else wh.read(name)
        back = spark.read.schema(model.schema).option("header", True).option("escape", '"').csv(f"{root}/{name}")
        assert_same_rows(back.collect(), model.collect(), name)
        assert summary[name][1] == model.count()


def test_export_continues_after_a_failed_table(spark, built):
    wh, _, _ = built
    out = refresh.export_marts(wh, wh.path("exports_partial"), ("no_such_table", "dim_stores"))
    assert {r["table_name"]: r["status"] for r in out.collect()} == {"no_such_table": "FAILED", "dim_stores": "SUCCESS"}


def test_missing_column_fails_only_its_dataset(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)
    folder = tmp_path / "raw"
    for name in ("raw_products", "raw_stores", "outage_calendar"):
        raw.table(name).write.parquet(str(folder / f"{name}.parquet"))
    raw.sales.drop("revenue").write.parquet(str(folder / "raw_sales.parquet"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    run = landing.land_raw_datasets(read_raw_tables(spark, str(folder)), wh, FIXED_LOADED_AT)
    status = {o.dataset: (o.status, o.rows_out) for o in run.outcomes}
    assert status["sales"] == ("FAILED", None)
    assert "revenue" in [o.error for o in run.outcomes if o.dataset == "sales"][0]
    assert all(status[d][0] == "SUCCESS" for d in ("products", "stores", "loadshedding"))
    assert not wh.exists("landed_sales")
    with pytest.raises(refresh.ModelBuildRefused):
        refresh.build_models(wh, run)
    assert [r["table_name"] for r in landing.landed_row_counts(wh, run).collect()] == [
        "landed_products", "landed_stores", "landed_loadshedding"]


def test_failed_quarantine_leaves_the_other_datasets(spark, small_dir, tmp_path, monkeypatch):
    replace = Warehouse.replace

    def full_disk(self, df, name, partition_by=()):
        if name == landing.REJECTS_TABLE:
            raise OSError("no space\nfor rejects")
        replace(self, df, name, partition_by)

    monkeypatch.setattr(Warehouse, "replace", full_disk)
    run = landing.land_raw_datasets(read_raw_tables(spark, small_dir), Warehouse(spark, str(tmp_path)), FIXED_LOADED_AT)
    assert [o.status for o in run.outcomes].count("SUCCESS") == 3
    assert [o.error for o in run.outcomes if o.status == "FAILED"] == ["no space\nfor rejects"]


def test_published_models_are_read_by_name(spark, built):
    wh, _, counts = built
    assert spark.sql("SELECT count(*) FROM mart_monthly_revenue").first()[0] == counts["mart_monthly_revenue"]
    rows = {(r["model_name"], r["column_name"]): r for r in refresh.data_dictionary(spark).collect()}
    assert {m for m, _ in rows} == set(refresh.MODEL_NAMES)
    sale_id = rows["fact_sales", "sale_id"]
    assert (sale_id["position"], sale_id["data_type"], sale_id["null_count"], sale_id["checks"]) == (1, "string", 0, "not_null, unique")
    assert rows["stg_sales", "revenue"]["data_type"] == "decimal(10,2)" and rows["stg_sales", "revenue"]["checks"] is None
    cogs = rows["fact_sales", "cogs"]
    assert cogs["row_count"] == counts["fact_sales"]
    assert cogs["null_count"] == refresh.read_fact(wh).where("cogs IS NULL").count() > 0


def test_jobs_store_the_tables_they_return(spark, small_dir):
    for name in ("dim_products", "fact_sales_current", "stg_stores"):
        returned = getattr(jobs, name)(spark, small_dir)
        assert_same_rows(spark.table(name).collect(), returned.collect(), name)


def test_csv_feeds_land_as_parquet_feeds_do(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)
    for name in ("raw_products", "raw_stores", "outage_calendar"):
        write_csv(raw.table(name), str(tmp_path / f"{name}.csv"))
    sales = raw.sales.select(*reversed(raw.sales.columns))
    write_csv(sales.withColumn("received_at", sales["received_at"].cast("string")), str(tmp_path / "raw_sales.csv"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    run = landing.land_raw_datasets(read_raw_tables(spark, str(tmp_path), "csv"), wh, FIXED_LOADED_AT)
    assert run.all_landed
    refresh.build_models(wh, run)
    assert_same_rows(refresh.read_fact(wh).collect(), jobs.models(spark, small_dir).fact_sales.collect(), "fact")

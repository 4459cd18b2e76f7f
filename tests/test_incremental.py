"""Incremental upkeep equals a full rebuild, whatever the batching."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridmart.operators import deliveries, marts
from gridmart.operators import staging as stg
from gridmart.plans import incremental, jobs
from gridmart.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows


def _by_arrival(landed, parts: int):
    """Split landed rows into parts of whole deliveries, in arrival order."""
    deliveries = landed.select("source_file", "received_at").distinct().withColumn(
        "_b", F.ntile(parts).over(Window.orderBy("received_at", "source_file"))
    )
    ranked = landed.join(deliveries, ["source_file", "received_at"]).select(*landed.columns, "_b")
    return [ranked.where(F.col("_b") == i + 1).drop("_b") for i in range(parts)]


def test_current_sales_table_is_order_free_and_idempotent(spark, odd_dir, tmp_path):
    landed = jobs.ingest_sales(spark, odd_dir)
    table = incremental.CurrentSalesTable(Warehouse(spark, str(tmp_path)))
    chunks = _by_arrival(landed, 3)
    for chunk in reversed(chunks):
        table.merge(chunk)
    table.merge(chunks[1])  # a delivery processed twice
    assert_same_rows(table.current().collect(), deliveries.upsert_sales_versions(landed).collect(), "upsert")


def test_incremental_mart_equals_full_rebuild(spark, small_dir, tmp_path):
    m = jobs.models(spark, small_dir)
    agg = incremental.IncrementalAggregate(Warehouse(spark, str(tmp_path)), incremental.MONTHLY_MART)
    chunks = _by_arrival(m.landed_sales, 3)
    for chunk in chunks:
        agg.refresh(chunk, m.stg_loadshedding)
    agg.refresh(chunks[0], m.stg_loadshedding)  # re-sent deliveries are skipped
    assert_same_rows(agg.table().collect(), m.mart_monthly_revenue.collect(), "incremental mart")


def test_calendar_change_recomputes_its_months(spark, small_dir, tmp_path):
    m = jobs.models(spark, small_dir)
    agg = incremental.IncrementalAggregate(Warehouse(spark, str(tmp_path)), incremental.MONTHLY_MART)
    agg.refresh(m.landed_sales, m.stg_loadshedding)
    changed = m.stg_loadshedding.withColumn(
        "stage", F.when(F.month("loadshed_date") == 3, F.lit(6)).otherwise(F.col("stage"))
    )
    agg.refresh(m.landed_sales.limit(0), changed)
    full = marts.mart_monthly_revenue(marts.fact_sales(stg.stage_sales_rows(m.landed_sales), changed))
    assert_same_rows(agg.table().collect(), full.collect(), "after calendar change")


def test_incremental_store_daily_equals_full(spark, small_dir, tmp_path):
    m = jobs.models(spark, small_dir)
    agg = incremental.IncrementalAggregate(Warehouse(spark, str(tmp_path)), incremental.STORE_DAILY_REVENUE)
    for chunk in _by_arrival(m.landed_sales, 2):
        agg.refresh(chunk, m.stg_loadshedding)
    assert_same_rows(agg.table().collect(), jobs.store_daily_revenue(spark, small_dir).collect(), "store daily")


def test_compaction_keeps_current_versions(spark, small_dir, tmp_path):
    landed = jobs.ingest_sales(spark, small_dir)
    table = incremental.CurrentSalesTable(Warehouse(spark, str(tmp_path)))
    chunks = _by_arrival(landed, 4)
    table.merge(chunks[0])
    table.merge(chunks[1])
    assert table.compact() == 1
    table.merge(chunks[3])
    table.merge(chunks[2])
    table.merge(chunks[0])  # an old delivery again, after compaction
    expected = deliveries.upsert_sales_versions(landed).collect()
    assert_same_rows(table.current().collect(), expected, "after compaction")
    assert table.compact() == 4
    assert_same_rows(table.current().collect(), expected, "after second compaction")


def test_replayed_batch_and_split_delivery_keep_their_sales(spark, small_dir, tmp_path):
    m = jobs.models(spark, small_dir)
    agg = incremental.IncrementalAggregate(Warehouse(spark, str(tmp_path)), incremental.MONTHLY_MART)
    # Rows of one delivery fall into all three batches.
    part = F.pmod(F.xxhash64("sale_id", "_loaded_at"), F.lit(3))
    batches = [m.landed_sales.where(part == i) for i in range(3)]
    for number in (0, 1, 1, 2):
        agg.refresh(batches[number], m.stg_loadshedding, batch_id=number, skip_known=False)
    assert_same_rows(agg.table().collect(), m.mart_monthly_revenue.collect(), "after a replay")


def test_calendar_change_survives_a_stop(spark, small_dir, tmp_path, monkeypatch):
    m = jobs.models(spark, small_dir)
    agg = incremental.IncrementalAggregate(Warehouse(spark, str(tmp_path)), incremental.MONTHLY_MART)
    agg.refresh(m.landed_sales, m.stg_loadshedding)
    changed = m.stg_loadshedding.withColumn("stage", F.lit(4))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental.IncrementalAggregate, "_recompute", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            agg.refresh(m.landed_sales.limit(0), changed)
    agg.refresh(m.landed_sales.limit(0), changed)
    full = marts.mart_monthly_revenue(marts.fact_sales(stg.stage_sales_rows(m.landed_sales), changed))
    assert_same_rows(agg.table().collect(), full.collect(), "after the stop")

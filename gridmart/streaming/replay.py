"""Replay a stored feed as delivery files through the streaming jobs.

The files are written in one pass, each with the deliveries of one span of
arrival times, so a delivery is never split. The streaming jobs then catch up
on them as they would on files that arrive one after another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridmart.plans import jobs
from gridmart.plans.incremental import CurrentSalesTable
from gridmart.sources.raw import read_raw_tables
from gridmart.sources.warehouse import Warehouse, checkpoint_root, default_warehouse_root
from gridmart.streaming import sales as streams

# A micro-batch takes a quarter of the feed, in as many files as a dozen cores can read side by side.
DEFAULT_FILES = 48
FILES_PER_TRIGGER = 12


def write_deliveries(raw_sales: DataFrame, landing_dir: str, files: int) -> None:
    """Add raw_sales to landing_dir as about ``files`` files by time of arrival."""
    raw_sales.repartitionByRange(files, "received_at").write.mode("append").parquet(landing_dir)


def run_folder(spark: SparkSession, sf_dir: str, job: str) -> tuple[Warehouse, str, str]:
    tag = os.path.basename(os.path.normpath(sf_dir))
    run = f"{job}/{tag}/run-{uuid.uuid4().hex[:12]}"
    wh = Warehouse(spark, f"{default_warehouse_root(spark)}/{run}")
    return wh, wh.path("landing"), f"{checkpoint_root(spark)}/{run}"


def _await(query) -> None:
    """Wait until a catch-up run has ended; raises the error that ended it."""
    query.awaitTermination()


def stream_ingest_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh, landing, ckpt = run_folder(spark, sf_dir, "stream_ingest_sales")
    write_deliveries(read_raw_tables(spark, sf_dir).sales, landing, DEFAULT_FILES)
    _await(streams.start_ingest_stream(spark, landing, wh, ckpt, FILES_PER_TRIGGER))
    return streams.streamed_landed_sales(wh)


def stream_upsert_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh, landing, ckpt = run_folder(spark, sf_dir, "stream_upsert_sales")
    write_deliveries(read_raw_tables(spark, sf_dir).sales, landing, DEFAULT_FILES)
    _await(streams.start_upsert_stream(spark, landing, wh, ckpt, FILES_PER_TRIGGER))
    return CurrentSalesTable(wh).current()


def stream_monthly_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh, landing, ckpt = run_folder(spark, sf_dir, "stream_monthly_mart")
    write_deliveries(read_raw_tables(spark, sf_dir).sales, landing, DEFAULT_FILES)
    calendar = jobs.models(spark, sf_dir).stg_loadshedding
    _await(streams.start_monthly_mart_stream(spark, landing, wh, ckpt, calendar, FILES_PER_TRIGGER))
    return streams.monthly_mart_table(wh)


def stream_store_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh, landing, ckpt = run_folder(spark, sf_dir, "stream_store_daily_revenue")
    write_deliveries(read_raw_tables(spark, sf_dir).sales, landing, DEFAULT_FILES)
    calendar = jobs.models(spark, sf_dir).stg_loadshedding
    _await(streams.start_store_daily_stream(spark, landing, wh, ckpt, calendar, FILES_PER_TRIGGER))
    return streams.store_daily_table(wh)

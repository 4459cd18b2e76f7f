"""Streaming landing, upserts and marts over sales delivery files.

Raw sales arrive as files in a landing folder. Each job reads them with
Structured Streaming's file source, whose checkpoint records which files each
micro-batch took, and applies the batch operators of this package in
foreachBatch. Every batch write is idempotent for its epoch id (a per-epoch
folder written with overwrite, an order-free merge, or the delivery log of
IncrementalAggregate), so a micro-batch that is replayed after a failure or
restart neither loses nor repeats a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmart.operators.ingest import ingest_sales, sales_rejects, utc_now_seconds
from gridmart.plans.incremental import (
    MONTHLY_MART,
    STORE_DAILY_REVENUE,
    CurrentSalesTable,
    IncrementalAggregate,
)
from gridmart.schemas import RAW_SALES
from gridmart.sources.warehouse import Warehouse

LANDED_STREAM_TABLE = "landed_sales_stream"
REJECTS_STREAM_TABLE = "landed_sales_stream_rejects"


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Raw sales files of a landing folder as a stream (Parquet, raw schema).

    Files are taken oldest first, max_files_per_trigger per micro-batch.
    """
    return (
        spark.readStream.schema(RAW_SALES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def _start(stream: DataFrame, handler, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def land_batch(warehouse: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    """Land one micro-batch: landed rows and rejected rows each go to the
    epoch's own folder, replaced if the epoch is replayed."""
    loaded_at = utc_now_seconds()
    ingest_sales(batch, loaded_at).write.mode("overwrite").parquet(
        warehouse.path(f"{LANDED_STREAM_TABLE}/batch={epoch_id}")
    )
    sales_rejects(batch).write.mode("overwrite").parquet(warehouse.path(f"{REJECTS_STREAM_TABLE}/batch={epoch_id}"))


def start_ingest_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                        max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Land sales continuously with the rules of batch landing; _loaded_at is
    the time each delivery was processed."""
    return _start(
        delivery_stream(spark, landing_dir, max_files_per_trigger),
        lambda df, epoch: land_batch(warehouse, df, epoch),
        checkpoint_dir, "land_sales", available_now,
    )


def streamed_landed_sales(warehouse: Warehouse) -> DataFrame:
    """All rows landed by the ingest stream, without the epoch column."""
    return warehouse.read(LANDED_STREAM_TABLE).drop("batch")


def start_upsert_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                        max_files_per_trigger: int = 1000, available_now: bool = True,
                        table_name: str = "current_sales_state") -> StreamingQuery:
    """Merge each arriving delivery into the current-sales table by sale_id."""
    table = CurrentSalesTable(warehouse, table_name)
    return _start(
        delivery_stream(spark, landing_dir, max_files_per_trigger),
        lambda df, epoch: table.add(ingest_sales(df, utc_now_seconds()), epoch),
        checkpoint_dir, "upsert_sales", available_now,
    )


def _start_aggregate_stream(spark, landing_dir, warehouse, checkpoint_dir, calendar, spec, folder,
                            max_files_per_trigger, available_now, name) -> StreamingQuery:
    agg = IncrementalAggregate(warehouse, spec, folder)
    return _start(
        delivery_stream(spark, landing_dir, max_files_per_trigger),
        lambda df, epoch: agg.refresh(ingest_sales(df, utc_now_seconds()), calendar, batch_id=epoch, skip_known=False),
        checkpoint_dir, name, available_now,
    )


def start_monthly_mart_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                              stg_calendar: DataFrame, max_files_per_trigger: int = 1000,
                              available_now: bool = True, folder: str = "stream_monthly_mart") -> StreamingQuery:
    """Keep the monthly mart current as deliveries arrive; a late row updates
    the month of its trading date."""
    return _start_aggregate_stream(spark, landing_dir, warehouse, checkpoint_dir, stg_calendar, MONTHLY_MART,
                                   folder, max_files_per_trigger, available_now, "monthly_mart")


def start_store_daily_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                             stg_calendar: DataFrame, max_files_per_trigger: int = 1000,
                             available_now: bool = True, folder: str = "stream_store_daily") -> StreamingQuery:
    """Keep revenue per store and trading day current as deliveries arrive."""
    return _start_aggregate_stream(spark, landing_dir, warehouse, checkpoint_dir, stg_calendar,
                                   STORE_DAILY_REVENUE, folder, max_files_per_trigger, available_now,
                                   "store_daily_revenue")


def monthly_mart_table(warehouse: Warehouse, folder: str = "stream_monthly_mart") -> DataFrame:
    return IncrementalAggregate(warehouse, MONTHLY_MART, folder).table()


def store_daily_table(warehouse: Warehouse, folder: str = "stream_store_daily") -> DataFrame:
    return IncrementalAggregate(warehouse, STORE_DAILY_REVENUE, folder).table()

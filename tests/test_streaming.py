"""Streaming jobs over delivery files: a stop and restart and a replayed
micro-batch leave the same rows as a batch run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridmart.operators import deliveries, ingest
from gridmart.plans import jobs
from gridmart.plans.incremental import CurrentSalesTable
from gridmart.sources.raw import read_raw_tables
from gridmart.sources.warehouse import Warehouse
from gridmart.streaming import sales as streams
from gridmart.streaming.replay import write_deliveries
from tests.helpers import assert_same_rows

CHUNKS = 6


def _run(query):
    query.awaitTermination(600)
    assert query.exception() is None


def test_ingest_stream_survives_restart_and_replay(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_raw_tables(spark, folder).sales
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    early = F.col("received_at") < F.lit("2024-07-01").cast("timestamp")
    write_deliveries(raw.where(early), landing, CHUNKS)
    _run(streams.start_ingest_stream(spark, landing, wh, ckpt))
    write_deliveries(raw.where(~early), landing, CHUNKS)
    _run(streams.start_ingest_stream(spark, landing, wh, ckpt))
    # Forget that the last micro-batch committed, so the restart replays it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for made_by_this_run in (str(last), f".{last}.crc"):
        path = os.path.join(commits, made_by_this_run)
        if os.path.exists(path):
            os.remove(path)
    _run(streams.start_ingest_stream(spark, landing, wh, ckpt))
    batch = ingest.ingest_sales(raw, ingest.FIXED_LOADED_AT).drop("_loaded_at")
    assert_same_rows(streams.streamed_landed_sales(wh).drop("_loaded_at").collect(), batch.collect(), "landed")


def test_upsert_and_mart_streams_equal_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_raw_tables(spark, folder).sales
    landing = str(tmp_path / "landing")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    write_deliveries(raw, landing, CHUNKS)
    m = jobs.models(spark, folder)
    _run(streams.start_upsert_stream(spark, landing, wh, str(tmp_path / "ck_upsert"), max_files_per_trigger=2))
    _run(streams.start_monthly_mart_stream(spark, landing, wh, str(tmp_path / "ck_mart"), m.stg_loadshedding,
                                           max_files_per_trigger=2))
    assert_same_rows(CurrentSalesTable(wh).current().collect(),
                     deliveries.upsert_sales_versions(m.landed_sales).collect(), "upsert")
    assert_same_rows(streams.monthly_mart_table(wh).collect(), m.mart_monthly_revenue.collect(), "mart")

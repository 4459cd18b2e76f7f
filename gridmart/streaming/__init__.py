"""Structured Streaming jobs over arriving sales delivery files."""

from gridmart.streaming.sales import (
    delivery_stream,
    start_ingest_stream,
    start_monthly_mart_stream,
    start_store_daily_stream,
    start_upsert_stream,
)

__all__ = [
    "delivery_stream",
    "start_ingest_stream",
    "start_monthly_mart_stream",
    "start_store_daily_stream",
    "start_upsert_stream",
]

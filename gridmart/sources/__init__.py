"""Readers and writers: raw feeds, the warehouse of landed tables and models, CSV export."""

from gridmart.sources.files import read_csv, write_csv
from gridmart.sources.raw import RawTables, read_raw_tables
from gridmart.sources.sizing import broadcast_if_bounded
from gridmart.sources.warehouse import PublishedTables, Warehouse, checkpoint_root, default_warehouse_root

__all__ = [
    "PublishedTables",
    "RawTables",
    "Warehouse",
    "broadcast_if_bounded",
    "checkpoint_root",
    "default_warehouse_root",
    "read_csv",
    "read_raw_tables",
    "write_csv",
]

"""Access to the raw feed tables, one Parquet or CSV table per feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridmart.schemas import RAW_TABLES
from gridmart.sources.files import read_csv


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one delivery folder, read lazily by name."""

    spark: SparkSession
    folder: str
    format: str = "parquet"  # or "csv"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.format}"

    def table(self, name: str) -> DataFrame:
        """Read a raw table. Known feeds are read with their declared schema,
        which saves schema inference and fixes column types by name."""
        if self.format == "csv":
            return read_csv(self.spark, self.path(name), RAW_TABLES.get(name), multi_line=True)
        reader = self.spark.read
        if name in RAW_TABLES:
            df = reader.parquet(self.path(name))
            expected = RAW_TABLES[name]
            present = set(df.columns)
            # Cast by name; columns missing from the file stay missing so that
            # the ingest rules can report them.
            cols = [df[f.name].cast(f.dataType).alias(f.name) if f.name in present else None for f in expected]
            extra = [df[c] for c in df.columns if c not in {f.name for f in expected}]
            return df.select(*[c for c in cols if c is not None], *extra)
        return reader.parquet(self.path(name))

    @property
    def sales(self) -> DataFrame:
        return self.table("raw_sales")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def stores(self) -> DataFrame:
        return self.table("raw_stores")

    @property
    def calendar(self) -> DataFrame:
        return self.table("outage_calendar")

    @property
    def outage_months(self) -> DataFrame:
        return self.table("outage_months")

    @property
    def stage_adjustments(self) -> DataFrame:
        return self.table("stage_adjustments")


def read_raw_tables(spark: SparkSession, folder: str, format: str = "parquet") -> RawTables:
    """Raw feed tables stored as ``<folder>/<name>.parquet``, or as headered
    CSV files or folders ``<folder>/<name>.csv`` with format "csv"."""
    return RawTables(spark, folder, format)

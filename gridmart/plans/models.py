"""The model layer as one lazily built set of DataFrames.

A ModelSet starts from four landed tables (freshly ingested or read back from
the warehouse) and derives the staging views, dimensions, fact and mart on
first use. Nothing runs until an action, so a report that needs only the
fact and the calendar reads only those columns of those tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from gridmart.operators import ingest as ing
from gridmart.operators import marts, staging
from gridmart.sources.raw import RawTables
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS


@dataclass
class ModelSet:
    landed_sales: DataFrame
    landed_products: DataFrame
    landed_stores: DataFrame
    landed_loadshedding: DataFrame
    max_broadcast_rows: int = field(default=DEFAULT_BROADCAST_ROWS)

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stg_sales(self.landed_sales)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.landed_products)

    @cached_property
    def stg_stores(self) -> DataFrame:
        return staging.stg_stores(self.landed_stores)

    @cached_property
    def stg_loadshedding(self) -> DataFrame:
        return staging.stg_loadshedding(self.landed_loadshedding)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return marts.dim_stores(self.stg_stores)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.stg_sales.drop("loaded_at"), self.stg_loadshedding, self.max_broadcast_rows)

    @cached_property
    def mart_monthly_revenue(self) -> DataFrame:
        return marts.mart_monthly_revenue(self.fact_sales)

    @cached_property
    def sales_star(self) -> DataFrame:
        return marts.sales_star(self.fact_sales, self.dim_stores, self.dim_products, self.max_broadcast_rows)

    def views(self) -> dict[str, DataFrame]:
        """Staging models by name, for publishing as SQL views."""
        return {
            "stg_sales": self.stg_sales,
            "stg_products": self.stg_products,
            "stg_stores": self.stg_stores,
            "stg_loadshedding": self.stg_loadshedding,
        }


def models_from_raw(raw: RawTables, loaded_at: datetime, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> ModelSet:
    """Models over freshly ingested raw feeds, without storing anything."""
    return ModelSet(
        landed_sales=ing.ingest_sales(raw.sales, loaded_at),
        landed_products=ing.ingest_products(raw.products, loaded_at),
        landed_stores=ing.ingest_stores(raw.stores, loaded_at),
        landed_loadshedding=ing.ingest_outage_calendar(raw.calendar, loaded_at),
        max_broadcast_rows=max_broadcast_rows,
    )

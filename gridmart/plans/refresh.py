"""Model build, quality report, CSV export and the nightly refresh.

The fact is written once, partitioned by sale year and month, and read back
for the mart, the checks and the export, so the calendar join runs once per
refresh. Reports that slice by date then prune whole month folders.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import marts
from gridmart.operators.quality import DECLARED_CHECKS, quality_report
from gridmart.plans.landing import LandingRun, land_raw_datasets, table_row_counts
from gridmart.plans.models import ModelSet
from gridmart.schemas import FACT_SALES_COLUMNS, MART_MONTHLY_COLUMNS
from gridmart.sources.files import write_csv
from gridmart.sources.raw import RawTables
from gridmart.sources.warehouse import PublishedTables, Warehouse

LOG = logging.getLogger(__name__)
FACT_PARTITIONS = ("sale_year", "sale_month")
# Large months have tasks of their own; only small ones share a task.
MONTHS_AT_ONCE = 8
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MODEL_NAMES = (
    "stg_sales", "stg_products", "stg_stores", "stg_loadshedding",
    "dim_products", "dim_stores", "fact_sales", "mart_monthly_revenue",
)
MART_NAMES = ("fact_sales", "dim_products", "dim_stores", "mart_monthly_revenue")
QUALITY_TABLE = "quality_report"


class ModelBuildRefused(RuntimeError):
    """Models are not rebuilt from a landing run in which a dataset failed."""


def landed_models(warehouse: Warehouse) -> ModelSet:
    """Models over the landed tables stored in the warehouse."""
    return ModelSet(
        landed_sales=warehouse.read("landed_sales"),
        landed_products=warehouse.read("landed_products"),
        landed_stores=warehouse.read("landed_stores"),
        landed_loadshedding=warehouse.read("landed_loadshedding"),
    )


def read_fact(warehouse: Warehouse) -> DataFrame:
    """The stored fact with its columns in model order."""
    return warehouse.read("fact_sales").select(*FACT_SALES_COLUMNS)


def read_mart(warehouse: Warehouse, name: str = "mart_monthly_revenue") -> DataFrame:
    """The stored monthly mart, in year, month, store order."""
    return in_mart_order(warehouse.read(name).select(*MART_MONTHLY_COLUMNS))


def in_mart_order(mart: DataFrame) -> DataFrame:
    return mart.orderBy(
        F.asc_nulls_last("sale_year"), F.asc_nulls_last("sale_month"), F.asc_nulls_last("store_id")
    )


def publish_views(models: ModelSet) -> None:
    """Expose the four staging models to SQL users as temporary views."""
    for name, view in models.views().items():
        view.createOrReplaceTempView(name)


def fact_by_month(models: ModelSet) -> DataFrame:
    """The fact with the sales of each month side by side. They are dealt out before the calendar
    widens their rows, and adaptive execution splits large months into tasks of moderate size."""
    sales = models.stg_sales.drop("loaded_at").withColumn("_month", F.trunc("sale_date", "month")).hint("rebalance", "_month")
    return marts.fact_sales(sales, models.stg_loadshedding, models.max_broadcast_rows)


@contextmanager
def open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let each task write up to so many folders of a partitioned table side by side. It then sorts
    only the rows of further ones, instead of all its rows."""
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, files)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_marts(warehouse: Warehouse, models: ModelSet, partition_fact: bool = True) -> None:
    """Fully rebuild the dimensions, the fact (partitioned by sale year and
    month) and the monthly mart (from the stored fact)."""
    warehouse.replace(models.dim_products, "dim_products")
    warehouse.replace(models.dim_stores, "dim_stores")
    if partition_fact:
        with open_files(warehouse.spark, MONTHS_AT_ONCE):
            warehouse.replace(fact_by_month(models), "fact_sales", FACT_PARTITIONS)
    else:
        warehouse.replace(models.fact_sales, "fact_sales")
    warehouse.replace(marts.mart_monthly_revenue(read_fact(warehouse)), "mart_monthly_revenue")


def publish_marts(warehouse: Warehouse, models: ModelSet, partition_fact: bool = True) -> None:
    """Rebuild the marts and publish them under their names in SQL."""
    write_marts(warehouse, models, partition_fact)
    for name in MART_NAMES:
        warehouse.publish(name, FACT_SALES_COLUMNS if name == "fact_sales" else ("*",))


def reload_marts(published: PublishedTables, models: ModelSet) -> None:
    """Replace the published dimensions, fact and mart as a whole. If a table can't be written,
    readers keep the previous four."""
    with published.new() as warehouse:
        write_marts(warehouse, models)


def build_models(warehouse: Warehouse, run: LandingRun, partition_fact: bool = True) -> DataFrame:
    """Rebuild views, dimensions, fact and mart from the run's landed tables.

    Refuses (raises ModelBuildRefused) unless all four datasets landed in the
    run, leaving the previous models in place. Returns (model_name, row_count).
    """
    if not run.all_landed:
        failed = [o.dataset for o in run.outcomes if o.status != "SUCCESS"]
        raise ModelBuildRefused(f"not rebuilding models: dataset(s) failed to land: {', '.join(failed)}")
    m = landed_models(warehouse)
    publish_views(m)
    publish_marts(warehouse, m, partition_fact)
    stored = {
        "stg_sales": m.stg_sales, "stg_products": m.stg_products, "stg_stores": m.stg_stores,
        "stg_loadshedding": m.stg_loadshedding,
        "dim_products": warehouse.read("dim_products"), "dim_stores": warehouse.read("dim_stores"),
        "fact_sales": read_fact(warehouse), "mart_monthly_revenue": warehouse.read("mart_monthly_revenue"),
    }
    return table_row_counts(warehouse.spark, {n: stored[n] for n in MODEL_NAMES}, "model_name")


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Every column of the published models with its type, the rows of its
    model, its NULLs and its declared checks. Each model is read once."""
    checks: dict[tuple[str, str], list[str]] = {}
    for check in DECLARED_CHECKS:
        checks.setdefault((check.table, check.column), []).append(check.kind)
    parts = []
    for name in MODEL_NAMES:
        model = spark.table(name)
        nulls = [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"nulls_{i}") for i, c in enumerate(model.columns)]
        rows = [
            F.struct(
                F.lit(name).alias("model_name"), F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"), F.col("row_count"), F.col(f"nulls_{i}").alias("null_count"),
                F.lit(", ".join(sorted(checks.get((name, field.name), []))) or None).cast("string").alias("checks"),
            )
            for i, field in enumerate(model.schema)
        ]
        parts.append(model.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), *nulls).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def run_quality_report(warehouse: Warehouse) -> DataFrame:
    """Evaluate the declared checks over stored tables and models, store the
    report and return it. Failed checks never stop the run."""
    tables = {
        "landed_sales": warehouse.read("landed_sales"),
        "landed_products": warehouse.read("landed_products"),
        "landed_stores": warehouse.read("landed_stores"),
        "landed_loadshedding": warehouse.read("landed_loadshedding"),
        "fact_sales": read_fact(warehouse),
        "dim_products": warehouse.read("dim_products"),
        "dim_stores": warehouse.read("dim_stores"),
        "mart_monthly_revenue": warehouse.read("mart_monthly_revenue"),
    }
    warehouse.replace(quality_report(tables).coalesce(1), QUALITY_TABLE)
    return warehouse.read(QUALITY_TABLE)


def _export_one(warehouse: Warehouse, export_root: str, name: str) -> tuple:
    try:
        df = read_fact(warehouse) if name == "fact_sales" else warehouse.read(name)
        if name == "mart_monthly_revenue":
            df = read_mart(warehouse)
        obs = Observation(f"export_{name}")
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{export_root.rstrip('/')}/{name}")
        return (name, "SUCCESS", obs.get["rows"])
    except Exception:  # reported as data; the other tables are still exported
        LOG.exception("could not export %s", name)
        return (name, "FAILED", None)


def export_marts(warehouse: Warehouse, export_root: str, names: tuple[str, ...] = MART_NAMES,
                 parallel: int = 4) -> DataFrame:
    """Write each mart to its own CSV folder under export_root, up to
    `parallel` at a time; a failed table is reported and the others continue.
    Returns (table_name, status, row_count) in the order of names."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(lambda n: _export_one(warehouse, export_root, n), names))
    return warehouse.spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def end_to_end_refresh(raw: RawTables, warehouse: Warehouse, export_root: str, loaded_at: datetime) -> DataFrame:
    """Land, rebuild models, check and export; returns the monthly mart.

    If a dataset fails to land, the summary is stored and ModelBuildRefused
    is raised before any model is touched.
    """
    run = land_raw_datasets(raw, warehouse, loaded_at)
    build_models(warehouse, run)
    run_quality_report(warehouse)
    exported = export_marts(warehouse, export_root)
    warehouse.replace(exported.coalesce(1), "export_summary")
    return read_mart(warehouse)


def refreshed_sales(raw: RawTables, warehouse: Warehouse, loaded_at: datetime) -> DataFrame:
    """Land the feeds, rebuild the models and return the stored sales joined to
    stores and products. Refuses as build_models does."""
    build_models(warehouse, land_raw_datasets(raw, warehouse, loaded_at))
    return StoredModels(warehouse).sales_star


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

BUILD_MODELS_SQL = marts.model_sql(
    "\nUNION ALL ".join(f"SELECT '{n}' AS model_name, count(*) AS row_count FROM {n}" for n in MODEL_NAMES),
    [marts.MART_MONTHLY_REVENUE_CTE],
)

EXPORT_MARTS_SQL = marts.model_sql(
    "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, 'SUCCESS' AS status, count(*) AS row_count FROM {n}" for n in MART_NAMES
    ),
    [marts.MART_MONTHLY_REVENUE_CTE],
)


class StoredModels(ModelSet):
    """The model layer as stored by build_models: landed tables, dimensions,
    the month-partitioned fact and the mart are read back rather than
    recomputed, so reports scan only the columns and months they need."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            landed_sales=warehouse.read("landed_sales"),
            landed_products=warehouse.read("landed_products"),
            landed_stores=warehouse.read("landed_stores"),
            landed_loadshedding=warehouse.read("landed_loadshedding"),
        )
        self.warehouse = warehouse

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.warehouse.read("dim_products")

    @cached_property
    def dim_stores(self) -> DataFrame:
        return self.warehouse.read("dim_stores")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return read_fact(self.warehouse)

    @cached_property
    def mart_monthly_revenue(self) -> DataFrame:
        return read_mart(self.warehouse)

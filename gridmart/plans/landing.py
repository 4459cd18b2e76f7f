"""Landing run: validate, clean and store the four raw feeds independently.

Each dataset is one narrow job (scan, filter, project, write) whose read and
kept row counts are observed during the write itself, so landing never scans
a feed twice for its summary. A dataset that fails (a missing required
column, or an error while writing) is reported and does not stop the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridmart.operators.ingest import MissingColumnsError, ingest, require_columns, sales_rejects
from gridmart.schemas import RULE_SETS, SALES_RULES, RuleSet
from gridmart.sources.raw import RawTables
from gridmart.sources.warehouse import Warehouse

SUMMARY_SCHEMA = "dataset string, status string, rows_in bigint, rows_out bigint, error string"
REJECTS_TABLE = "landed_sales_rejects"
SUMMARY_TABLE = "ingest_summary"


class LandingFailed(RuntimeError):
    """A dataset that a job is to return could not be landed."""


@dataclass(frozen=True)
class DatasetOutcome:
    dataset: str
    landed_table: str
    status: str
    rows_in: int | None
    rows_out: int | None
    error: str | None


@dataclass(frozen=True)
class LandingRun:
    loaded_at: datetime
    outcomes: tuple[DatasetOutcome, ...]

    @property
    def all_landed(self) -> bool:
        return all(o.status == "SUCCESS" for o in self.outcomes)

    @property
    def landed_tables(self) -> list[str]:
        return [o.landed_table for o in self.outcomes if o.status == "SUCCESS"]

    def summary(self, spark) -> DataFrame:
        """The run summary as a DataFrame (one row per dataset)."""
        rows = [(o.dataset, o.status, o.rows_in, o.rows_out, o.error) for o in self.outcomes]
        return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _error_text(e: BaseException) -> str:
    return str(e).strip() or type(e).__name__


def land_dataset(raw: DataFrame, rules: RuleSet, warehouse: Warehouse, loaded_at: datetime,
                 source_name: str | None = None) -> DatasetOutcome:
    """Validate, clean and store one raw dataset, replacing its landed table."""
    try:
        require_columns(raw, rules.required, rules.dataset)
    except MissingColumnsError as e:
        return DatasetOutcome(rules.dataset, rules.landed_table, "FAILED", raw.count(), None, str(e))
    seen = Observation(f"{rules.dataset}_read")
    kept = Observation(f"{rules.dataset}_kept")
    counted = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    landed = ingest(counted, rules, loaded_at, source_name).observe(kept, F.count(F.lit(1)).alias("rows"))
    try:
        warehouse.replace(landed, rules.landed_table)
    except Exception as e:  # reported as data; the other datasets continue
        return DatasetOutcome(rules.dataset, rules.landed_table, "FAILED", None, None, _error_text(e))
    return DatasetOutcome(rules.dataset, rules.landed_table, "SUCCESS", seen.get["rows"], kept.get["rows"], None)


def _land_one(raw: RawTables, rules: RuleSet, warehouse: Warehouse, loaded_at: datetime,
              quarantine_rejects: bool) -> DatasetOutcome:
    try:
        df = raw.table(rules.raw_table)
    except Exception as e:  # an unreadable feed fails only its own dataset
        return DatasetOutcome(rules.dataset, rules.landed_table, "FAILED", None, None, _error_text(e))
    try:
        outcome = land_dataset(df, rules, warehouse, loaded_at)
        if rules is SALES_RULES and quarantine_rejects and outcome.status == "SUCCESS":
            warehouse.replace(sales_rejects(df), REJECTS_TABLE)
    except Exception as e:  # rejected rows that can't be kept fail the dataset
        return DatasetOutcome(rules.dataset, rules.landed_table, "FAILED", None, None, _error_text(e))
    return outcome


def land_raw_datasets(raw: RawTables, warehouse: Warehouse, loaded_at: datetime,
                      quarantine_rejects: bool = True, parallel: int = 4) -> LandingRun:
    """Land sales, products, stores and the outage calendar with one load
    stamp; store the run summary and, for sales, the rejected rows.

    The datasets are independent, so their jobs are submitted from up to
    `parallel` threads and run side by side on the cluster; a failure stays
    within its own dataset and the summary keeps the fixed dataset order.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        outcomes = list(pool.map(lambda r: _land_one(raw, r, warehouse, loaded_at, quarantine_rejects), RULE_SETS))
    run = LandingRun(loaded_at, tuple(outcomes))
    warehouse.replace(run.summary(warehouse.spark).coalesce(1), SUMMARY_TABLE)
    return run


def table_row_counts(spark, tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """(name, row_count) per table, as one job over all of them."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], f"{name_column} string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_row_counts(warehouse: Warehouse, run: LandingRun) -> DataFrame:
    """Rows held by each table landed in the run (failed datasets have no row)."""
    return table_row_counts(warehouse.spark, {t: warehouse.read(t) for t in run.landed_tables})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of a run in which every dataset lands.

def _landing_sql(select: str) -> str:
    from gridmart.operators.staging import STAGING_CTES
    from gridmart.operators.sqlbase import with_ctes

    return with_ctes(STAGING_CTES, select)


INGEST_RAW_DATASETS_SQL = _landing_sql(
    """SELECT 'sales' AS dataset, 'SUCCESS' AS status, (SELECT count(*) FROM raw_sales) AS rows_in,
       (SELECT count(*) FROM landed_sales) AS rows_out, CAST(NULL AS VARCHAR) AS error
UNION ALL SELECT 'products', 'SUCCESS', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM landed_products), NULL
UNION ALL SELECT 'stores', 'SUCCESS', (SELECT count(*) FROM raw_stores), (SELECT count(*) FROM landed_stores), NULL
UNION ALL SELECT 'loadshedding', 'SUCCESS', (SELECT count(*) FROM outage_calendar),
       (SELECT count(*) FROM landed_loadshedding), NULL"""
)

LANDED_ROW_COUNTS_SQL = _landing_sql(
    """SELECT 'landed_sales' AS table_name, count(*) AS row_count FROM landed_sales
UNION ALL SELECT 'landed_products', count(*) FROM landed_products
UNION ALL SELECT 'landed_stores', count(*) FROM landed_stores
UNION ALL SELECT 'landed_loadshedding', count(*) FROM landed_loadshedding"""
)

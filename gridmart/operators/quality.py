"""Declarative data-quality checks that report failures and remove nothing.

Checks of one table share scans where they can: all not-null checks of a
table are one aggregate; a uniqueness check is one grouped count (partial
aggregation combines repeated ids map-side); an accepted-values check is a
distinct count over the few values outside the list.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.marts import MART_MONTHLY_REVENUE_CTE, model_sql


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # "not_null", "unique" or "accepted_values"
    values: tuple = ()


def _declared(table: str, kind: str, columns: Iterable[str], values: tuple = ()) -> list[Check]:
    return [Check(table, c, kind, values) for c in columns]


# The declared checks: not-null and unique columns of the landed tables and
# models, and the accepted stages of the fact.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _declared("landed_sales", "not_null", ["sale_id", "date", "store_id", "product_id"])
    + _declared("landed_sales", "unique", ["sale_id"])
    + _declared("landed_products", "not_null", ["product_id"])
    + _declared("landed_products", "unique", ["product_id"])
    + _declared("landed_stores", "not_null", ["store_id"])
    + _declared("landed_stores", "unique", ["store_id"])
    + _declared("landed_loadshedding", "not_null", ["date"])
    + _declared("landed_loadshedding", "unique", ["date"])
    + _declared("fact_sales", "not_null", ["sale_id", "sale_date", "revenue"])
    + _declared("fact_sales", "unique", ["sale_id"])
    + _declared("fact_sales", "accepted_values", ["loadshed_stage"], tuple(range(0, 7)))
    + _declared("dim_products", "not_null", ["product_id"])
    + _declared("dim_products", "unique", ["product_id"])
    + _declared("dim_stores", "not_null", ["store_id"])
    + _declared("dim_stores", "unique", ["store_id"])
    + _declared("mart_monthly_revenue", "not_null", ["total_revenue", "gross_margin_pct"])
)

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures", "passed")


def _row(check: Check, failures) -> list:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    ]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Failing rows of a not-null check: every row whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Failing values of a uniqueness check: non-NULL values held by more
    than one row, with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Failing values of an accepted-values check: non-NULL values outside
    the list, with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(c).agg(F.count(F.lit(1)).alias("rows"))


def not_null_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per not-null check of one table, from a single aggregate."""
    agg = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_f{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(*_row(c, F.col(f"_f{i}"))) for i, c in enumerate(checks)])
    return agg.select(F.inline(rows))


def unique_failures(df: DataFrame, check: Check) -> DataFrame:
    """Number of distinct non-NULL values held by more than one row."""
    c = F.col(check.column)
    dup = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.agg(*_row(check, F.count(F.lit(1))))


def accepted_values_failures(df: DataFrame, check: Check) -> DataFrame:
    """Number of distinct non-NULL values outside the accepted list."""
    c = F.col(check.column)
    bad = df.where(c.isNotNull() & ~c.isin(list(check.values)))
    return bad.agg(*_row(check, F.count_distinct(c)))


def quality_report(tables: Mapping[str, DataFrame], checks: Iterable[Check] = DECLARED_CHECKS) -> DataFrame:
    """Evaluate checks over named tables into (table_name, column_name,
    check_name, failures, passed); one row per check."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table, table_checks in by_table.items():
        df = tables[table]
        nn = [c for c in table_checks if c.kind == "not_null"]
        if nn:
            parts.append(not_null_failures(df, nn))
        for c in table_checks:
            if c.kind == "unique":
                parts.append(unique_failures(df, c))
            elif c.kind == "accepted_values":
                parts.append(accepted_values_failures(df, c))
            elif c.kind != "not_null":
                raise ValueError(f"unknown check kind {c.kind!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def duplicate_dimension_ids(dim_products: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Dimension ids listed more than once, with rows and distinct versions
    (all columns compared, NULLs equal)."""

    def dups(dim: DataFrame, key: str, name: str) -> DataFrame:
        versions = F.count_distinct(F.struct(*[F.col(c) for c in dim.columns]))
        per = dim.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"), versions.cast("bigint").alias("versions")
        )
        return per.where(F.col("rows") >= 2).select(F.lit(name).alias("dimension"), F.col(key).alias("id"), "rows", "versions")

    return dups(dim_products, "product_id", "products").unionByName(dups(dim_stores, "store_id", "stores"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _check_sql(c: Check) -> str:
    head = f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
    if c.kind == "not_null":
        return head + f"count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.table}"
    if c.kind == "unique":
        return head + (
            f"count(*) AS failures FROM (SELECT {c.column} FROM {c.table} WHERE {c.column} IS NOT NULL "
            f"GROUP BY {c.column} HAVING count(*) > 1)"
        )
    vals = ", ".join(str(v) for v in c.values)
    return head + f"count(DISTINCT {c.column}) AS failures FROM {c.table} WHERE {c.column} NOT IN ({vals})"


QUALITY_REPORT_SQL = model_sql(
    "SELECT *, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_check_sql(c) for c in DECLARED_CHECKS)
    + "\n)",
    [MART_MONTHLY_REVENUE_CTE],
)

DUPLICATE_DIMENSION_IDS_SQL = model_sql(
    """SELECT 'products' AS dimension, product_id AS id, count(*) AS rows,
       count(DISTINCT row(product_id, product_name, category, unit_cost, unit_price, margin, margin_pct, margin_tier))
         AS versions
FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'stores', store_id, count(*), count(DISTINCT row(store_id, store_name, city, province, region))
FROM dim_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) >= 2"""
)

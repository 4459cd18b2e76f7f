"""Landing: validate, clean and stamp raw feeds before they are stored.

Order per dataset: required columns, not-null rules, positive rules, then
cleaning (whitespace stripping, empty text to NULL, ISO dates) and lineage
columns. Validation runs before cleaning, so a whitespace-only id passes
validation and lands as NULL. The whole chain is one narrow plan: scan,
filter, project; it needs no shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from gridmart.functions.dates import parse_iso_date
from gridmart.functions.text import clean_text
from gridmart.operators.sqlbase import clean_text_sql, iso_date_sql
from gridmart.schemas import (
    CALENDAR_RULES,
    PRODUCTS_RULES,
    SALES_RULES,
    STORES_RULES,
    RuleSet,
)

# Load stamp for runs that must be reproducible (replays and tests).
FIXED_LOADED_AT = datetime(2026, 1, 1, 0, 0, 0)


class MissingColumnsError(ValueError):
    """A feed lacks a required column; the dataset cannot be landed."""


def utc_now_seconds() -> datetime:
    """The current UTC time to whole seconds, as a naive datetime."""
    from datetime import timezone

    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def loaded_at_literal(loaded_at: datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone."""
    return F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], dataset: str = "") -> None:
    """Raise MissingColumnsError naming every required column df lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        where = f" in {dataset}" if dataset else ""
        raise MissingColumnsError(f"missing required column(s){where}: {', '.join(missing)}")


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present_value(df: DataFrame, name: str) -> Column:
    """Not NULL, and not NaN for floating columns."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if _is_floating(df, name) else c.isNotNull()


def above_zero(df: DataFrame, name: str) -> Column:
    """Strictly positive; NULL and NaN fail."""
    c = F.col(name)
    ok = c > 0
    if _is_floating(df, name):
        ok = ok & ~F.isnan(c)
    return F.coalesce(ok, F.lit(False))


def validity(df: DataFrame, rules: RuleSet) -> Column:
    """One predicate for all of a dataset's row rules."""
    cond = F.lit(True)
    for name in rules.not_null:
        if name in df.columns:
            cond = cond & present_value(df, name)
    for name in rules.positive:
        if name in df.columns:
            cond = cond & above_zero(df, name)
    return cond


def drop_nulls(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (NaN counts as NULL)."""
    cols = [c for c in columns if c in df.columns]
    return df.na.drop(how="any", subset=cols) if cols else df


def keep_positive(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep rows where every listed (present) column is above zero; NULL and NaN fail."""
    cond = F.lit(True)
    for name in columns:
        if name in df.columns:
            cond = cond & above_zero(df, name)
    return df.where(cond)


def validate(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Check required columns, then keep the rows that pass every rule."""
    require_columns(df, rules.required, rules.dataset)
    return df.where(validity(df, rules))


def clean(
    df: DataFrame,
    loaded_at: datetime,
    source: str | Column,
    date_columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Strip text, null empty text, parse date columns and add lineage.

    Date columns default to every column whose name contains "date"; they
    become DateType, NULL where the stripped text is not a yyyy-MM-dd date.
    """
    dates = set(date_columns) if date_columns is not None else {c for c in df.columns if "date" in c.lower()}
    cols = []
    for field in df.schema:
        name = field.name
        c = F.col(f"`{name}`")
        if isinstance(field.dataType, StringType):
            c = clean_text(c)
            if name in dates:
                c = parse_iso_date(c)
        cols.append(c.alias(name))
    src = source if isinstance(source, Column) else F.lit(source)
    return df.select(*cols, loaded_at_literal(loaded_at).alias("_loaded_at"), src.alias("_source_file"))


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip whitespace of any kind from every text column; empty text becomes NULL."""
    return df.select(*[
        clean_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema
    ])


def normalize_dates(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Parse date columns (default: names containing "date") written as
    yyyy-MM-dd into DateType; other text becomes NULL."""
    dates = set(columns) if columns is not None else {c for c in df.columns if "date" in c.lower()}
    return df.select(*[
        parse_iso_date(F.col(f"`{f.name}`")).alias(f.name)
        if f.name in dates and isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema
    ])


def add_lineage(df: DataFrame, source: str | Column, loaded_at: datetime) -> DataFrame:
    """Add _loaded_at (one UTC stamp per load) and _source_file."""
    src = source if isinstance(source, Column) else F.lit(source)
    return df.select("*", loaded_at_literal(loaded_at).alias("_loaded_at"), src.alias("_source_file"))


def ingest(df: DataFrame, rules: RuleSet, loaded_at: datetime, source_name: str | None = None) -> DataFrame:
    """Validate then clean one raw dataset; returns the rows to land."""
    kept = validate(df, rules)
    if rules.source_column and rules.source_column in df.columns:
        source: str | Column = clean_text(F.col(rules.source_column))
    else:
        source = source_name or rules.default_source
    return clean(kept, loaded_at, source)


def ingest_sales(raw_sales: DataFrame, loaded_at: datetime) -> DataFrame:
    """Landed sales; _source_file is each row's own feed file."""
    return ingest(raw_sales, SALES_RULES, loaded_at)


def ingest_products(raw_products: DataFrame, loaded_at: datetime, source_name: str = PRODUCTS_RULES.default_source) -> DataFrame:
    return ingest(raw_products, PRODUCTS_RULES, loaded_at, source_name)


def ingest_stores(raw_stores: DataFrame, loaded_at: datetime, source_name: str = STORES_RULES.default_source) -> DataFrame:
    return ingest(raw_stores, STORES_RULES, loaded_at, source_name)


def ingest_outage_calendar(
    raw_calendar: DataFrame, loaded_at: datetime, source_name: str = CALENDAR_RULES.default_source
) -> DataFrame:
    return ingest(raw_calendar, CALENDAR_RULES, loaded_at, source_name)


def sales_reject_reason(raw_sales: DataFrame) -> Column:
    """First rule a raw sales row breaks on its way to staged sales, else NULL.

    Landing rules first (NULL ids and date, non-positive measures), then the
    staging rules seen through cleaning (blank sale_id, unreadable date).
    Blank store or product ids are not a reason: such rows stage with NULL.
    """
    reason = None
    for name in ("sale_id", "date", "store_id", "product_id"):
        cond = ~present_value(raw_sales, name)
        reason = F.when(cond, F.lit(f"null_{name}")) if reason is None else reason.when(cond, F.lit(f"null_{name}"))
    for name in ("quantity", "unit_price", "revenue"):
        reason = reason.when(~above_zero(raw_sales, name), F.lit(f"bad_{name}"))
    reason = reason.when(clean_text("sale_id").isNull(), F.lit("blank_sale_id"))
    reason = reason.when(parse_iso_date(clean_text("date")).isNull(), F.lit("bad_date"))
    return reason


def sales_rejects(raw_sales: DataFrame) -> DataFrame:
    """Every raw sales row that never reaches staged sales, with its reason."""
    require_columns(raw_sales, SALES_RULES.required, SALES_RULES.dataset)
    return raw_sales.withColumn("reason", sales_reject_reason(raw_sales)).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the landed tables, as CTE definitions.

_LOADED_AT_SQL = f"TIMESTAMP '{FIXED_LOADED_AT:%Y-%m-%d %H:%M:%S}'"


def _pos(c: str) -> str:
    return f"coalesce({c} > 0 AND NOT isnan({c}), false)"


LANDED_SALES_CTE = f"""landed_sales AS (
  SELECT {clean_text_sql('sale_id')} AS sale_id,
         {iso_date_sql(clean_text_sql('date'))} AS date,
         {clean_text_sql('store_id')} AS store_id,
         {clean_text_sql('product_id')} AS product_id,
         quantity, unit_price, unit_cost, revenue, cogs,
         {clean_text_sql('source_file')} AS source_file,
         received_at,
         {_LOADED_AT_SQL} AS _loaded_at,
         {clean_text_sql('source_file')} AS _source_file
  FROM raw_sales
  WHERE sale_id IS NOT NULL AND date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    AND {_pos('quantity')} AND {_pos('unit_price')} AND {_pos('revenue')}
)"""

LANDED_PRODUCTS_CTE = f"""landed_products AS (
  SELECT {clean_text_sql('product_id')} AS product_id,
         {clean_text_sql('name')} AS name,
         {clean_text_sql('category')} AS category,
         cost, price,
         {_LOADED_AT_SQL} AS _loaded_at,
         'products.csv' AS _source_file
  FROM raw_products
  WHERE product_id IS NOT NULL AND name IS NOT NULL AND {_pos('cost')} AND {_pos('price')}
)"""

LANDED_STORES_CTE = f"""landed_stores AS (
  SELECT {clean_text_sql('store_id')} AS store_id,
         {clean_text_sql('name')} AS name,
         {clean_text_sql('city')} AS city,
         {clean_text_sql('province')} AS province,
         {_LOADED_AT_SQL} AS _loaded_at,
         'stores.csv' AS _source_file
  FROM raw_stores
  WHERE store_id IS NOT NULL AND name IS NOT NULL
)"""

LANDED_LOADSHEDDING_CTE = f"""landed_loadshedding AS (
  SELECT {iso_date_sql(clean_text_sql('date'))} AS date,
         stage, hours_without_power, scheduled,
         {_LOADED_AT_SQL} AS _loaded_at,
         'loadshedding.csv' AS _source_file
  FROM outage_calendar
  WHERE date IS NOT NULL AND stage IS NOT NULL AND NOT isnan(stage)
)"""

INGEST_SALES_SQL = f"WITH {LANDED_SALES_CTE}\nSELECT * FROM landed_sales"
INGEST_PRODUCTS_SQL = f"WITH {LANDED_PRODUCTS_CTE}\nSELECT * FROM landed_products"
INGEST_STORES_SQL = f"WITH {LANDED_STORES_CTE}\nSELECT * FROM landed_stores"
INGEST_OUTAGE_CALENDAR_SQL = f"WITH {LANDED_LOADSHEDDING_CTE}\nSELECT * FROM landed_loadshedding"

SALES_REJECTS_SQL = f"""SELECT * FROM (SELECT *, CASE
    WHEN sale_id IS NULL THEN 'null_sale_id'
    WHEN date IS NULL THEN 'null_date'
    WHEN store_id IS NULL THEN 'null_store_id'
    WHEN product_id IS NULL THEN 'null_product_id'
    WHEN NOT {_pos('quantity')} THEN 'bad_quantity'
    WHEN NOT {_pos('unit_price')} THEN 'bad_unit_price'
    WHEN NOT {_pos('revenue')} THEN 'bad_revenue'
    WHEN {clean_text_sql('sale_id')} IS NULL THEN 'blank_sale_id'
    WHEN {iso_date_sql(clean_text_sql('date'))} IS NULL THEN 'bad_date'
  END AS reason
FROM raw_sales)
WHERE reason IS NOT NULL"""


def reject_reasons_by_month(raw_sales: DataFrame) -> DataFrame:
    """Rejected raw sales rows per trading month and reason, to watch feed
    quality over time; rows whose date cannot be read have no month."""
    d = parse_iso_date(clean_text("date"))
    return sales_rejects(raw_sales).groupBy(
        F.year(d).alias("sale_year"), F.month(d).alias("sale_month"), F.col("reason")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


REJECT_REASONS_BY_MONTH_SQL = f"""SELECT CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month,
       reason, count(*) AS rows
FROM (SELECT reason, {iso_date_sql(clean_text_sql('date'))} AS d FROM ({SALES_REJECTS_SQL}))
GROUP BY 1, 2, 3"""

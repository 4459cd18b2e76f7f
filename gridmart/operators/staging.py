"""Staging models: typed, filtered views over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.labels import severity_label
from gridmart.functions.numbers import MONEY, PERCENT, fit_decimal, half_even_int, to_money
from gridmart.operators.ingest import (
    LANDED_LOADSHEDDING_CTE,
    LANDED_PRODUCTS_CTE,
    LANDED_SALES_CTE,
    LANDED_STORES_CTE,
    require_columns,
)
from gridmart.operators.sqlbase import money_sql, with_ctes

SALES_STAGING_COLUMNS = ("sale_id", "date", "store_id", "product_id", "quantity", "unit_price",
                         "unit_cost", "revenue", "cogs")


def stage_sales_rows(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rules for sales: keep rows with a sale_id, a date and positive
    quantity and revenue; type the measures. Columns in keep ride along."""
    require_columns(landed, SALES_STAGING_COLUMNS + keep, "landed sales")
    q = F.col("quantity")
    r = F.col("revenue")
    kept = landed.where(
        F.col("sale_id").isNotNull()
        & F.col("date").isNotNull()
        & F.coalesce((q > 0) & ~F.isnan(q), F.lit(False))
        & F.coalesce((r > 0) & ~F.isnan(r), F.lit(False))
    )
    typed = kept.select(
        F.col("sale_id"),
        F.col("date").cast("date").alias("sale_date"),
        F.upper("store_id").alias("store_id"),
        F.upper("product_id").alias("product_id"),
        half_even_int("quantity").alias("quantity"),
        to_money("unit_price", "unit_price").alias("unit_price"),
        to_money("unit_cost", "unit_cost").alias("unit_cost"),
        to_money("revenue", "revenue").alias("revenue"),
        to_money("cogs", "cogs").alias("cogs"),
        *[F.col(c) for c in keep],
    )
    # From the typed columns, so that each amount is converted once a row.
    profit = fit_decimal(F.col("revenue") - F.col("cogs"), MONEY, "gross_profit").alias("gross_profit")
    return typed.select(*typed.columns[:len(SALES_STAGING_COLUMNS)], profit, *keep)


def stg_sales(landed_sales: DataFrame) -> DataFrame:
    """Staged sales: valid rows, upper-case ids, integer quantity (halves to
    even), money as decimal(10,2) rounded half up, gross profit and the load
    stamp. Repeated rows and ids stay."""
    staged = stage_sales_rows(landed_sales, ("_loaded_at",))
    return staged.withColumn("_loaded_at", F.col("_loaded_at").cast("timestamp_ntz")).withColumnRenamed(
        "_loaded_at", "loaded_at"
    )


def stg_products(landed_products: DataFrame) -> DataFrame:
    """Staged products: upper-case ids, prices as money, margin and margin %."""
    require_columns(landed_products, ("product_id", "name", "category", "cost", "price"), "landed products")
    unit_cost = to_money("cost", "cost")
    unit_price = to_money("price", "price")
    margin = fit_decimal(unit_price - unit_cost, MONEY, "margin")
    pct = F.round(F.try_divide(margin, unit_price) * F.lit(100), 2)
    return landed_products.where(F.col("product_id").isNotNull()).select(
        F.upper("product_id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("category"),
        unit_cost.alias("unit_cost"),
        unit_price.alias("unit_price"),
        margin.alias("margin"),
        fit_decimal(pct, PERCENT, "margin_pct").alias("margin_pct"),
    )


def stg_stores(landed_stores: DataFrame) -> DataFrame:
    """Staged stores: upper-case ids and the store attributes."""
    require_columns(landed_stores, ("store_id", "name", "city", "province"), "landed stores")
    return landed_stores.where(F.col("store_id").isNotNull()).select(
        F.upper("store_id").alias("store_id"),
        F.col("name").alias("store_name"),
        F.col("city"),
        F.col("province"),
    )


def stg_loadshedding(landed_calendar: DataFrame) -> DataFrame:
    """Staged calendar: integer stage and hours and the severity label."""
    require_columns(landed_calendar, ("date", "stage", "hours_without_power"), "landed calendar")
    scheduled = F.col("scheduled") if "scheduled" in landed_calendar.columns else F.lit(None).cast("boolean")
    stage = half_even_int("stage")
    return landed_calendar.where(F.col("date").isNotNull()).select(
        F.col("date").cast("date").alias("loadshed_date"),
        stage.alias("stage"),
        half_even_int("hours_without_power").alias("hours_without_power"),
        scheduled.cast("boolean").alias("is_scheduled"),
        severity_label(stage).alias("severity_label"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the staging models, as CTE definitions.

def stg_sales_cte(name: str = "stg_sales", source: str = "landed_sales", loaded_at: bool = True) -> str:
    """Staging rules for sales as a DuckDB CTE over any landed-shape source."""
    stamp = ",\n         _loaded_at AS loaded_at" if loaded_at else ""
    return f"""{name} AS (
  SELECT sale_id, date AS sale_date, upper(store_id) AS store_id, upper(product_id) AS product_id,
         CAST(round_even(quantity, 0) AS INTEGER) AS quantity,
         {money_sql('unit_price')} AS unit_price,
         {money_sql('unit_cost')} AS unit_cost,
         {money_sql('revenue')} AS revenue,
         {money_sql('cogs')} AS cogs,
         CAST({money_sql('revenue')} - {money_sql('cogs')} AS DECIMAL(10,2)) AS gross_profit{stamp}
  FROM {source}
  WHERE sale_id IS NOT NULL AND date IS NOT NULL AND quantity > 0 AND revenue > 0
)"""


STG_SALES_CTE = stg_sales_cte()

STG_PRODUCTS_CTE = f"""stg_products AS (
  SELECT upper(product_id) AS product_id, name AS product_name, category,
         {money_sql('cost')} AS unit_cost,
         {money_sql('price')} AS unit_price,
         CAST({money_sql('price')} - {money_sql('cost')} AS DECIMAL(10,2)) AS margin,
         CAST(round(CAST({money_sql('price')} - {money_sql('cost')} AS DECIMAL(18,2)) * 100.0
                    / nullif({money_sql('price')}, 0), 2) AS DECIMAL(5,2)) AS margin_pct
  FROM landed_products
  WHERE product_id IS NOT NULL
)"""

STG_STORES_CTE = """stg_stores AS (
  SELECT upper(store_id) AS store_id, name AS store_name, city, province
  FROM landed_stores
  WHERE store_id IS NOT NULL
)"""

STG_LOADSHEDDING_CTE = """stg_loadshedding AS (
  SELECT date AS loadshed_date,
         CAST(round_even(stage, 0) AS INTEGER) AS stage,
         CAST(round_even(CASE WHEN NOT isnan(hours_without_power) THEN hours_without_power END, 0) AS INTEGER)
           AS hours_without_power,
         scheduled AS is_scheduled,
         CASE WHEN round_even(stage, 0) = 0 THEN 'None'
              WHEN round_even(stage, 0) <= 2 THEN 'Low'
              WHEN round_even(stage, 0) <= 4 THEN 'Medium'
              ELSE 'High' END AS severity_label
  FROM landed_loadshedding
  WHERE date IS NOT NULL
)"""

STAGING_CTES = [
    LANDED_SALES_CTE, LANDED_PRODUCTS_CTE, LANDED_STORES_CTE, LANDED_LOADSHEDDING_CTE,
    STG_SALES_CTE, STG_PRODUCTS_CTE, STG_STORES_CTE, STG_LOADSHEDDING_CTE,
]

STG_SALES_SQL = with_ctes(STAGING_CTES, "SELECT * FROM stg_sales")
STG_PRODUCTS_SQL = with_ctes(STAGING_CTES, "SELECT * FROM stg_products")
STG_STORES_SQL = with_ctes(STAGING_CTES, "SELECT * FROM stg_stores")
STG_LOADSHEDDING_SQL = with_ctes(STAGING_CTES, "SELECT * FROM stg_loadshedding")

"""Dimensions, the sales fact, the monthly revenue mart and the star join.

Scale notes. The calendar and the dimensions are small (bounded by days,
products and stores) and are broadcast only after a row-count check; beyond
the bound the planner falls back to a sort-merge join, where adaptive
execution splits hot keys such as a flagship store. Exact distinct counts
of sales run as two aggregations: the first shuffles on (group, sale_id), so a
store holding a third of all rows is spread over many tasks rather than one.
They are kept apart from the other measures (see sales_per_group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import date_attributes
from gridmart.functions.labels import margin_tier, region
from gridmart.functions.numbers import MONEY_TOTAL
from gridmart.operators.sqlbase import with_ctes
from gridmart.operators.staging import STAGING_CTES
from gridmart.schemas import FACT_SALES_COLUMNS, MART_MONTHLY_COLUMNS
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Staged products with their margin tier; repeated ids stay."""
    return stg_products.withColumn("margin_tier", margin_tier("margin_pct"))


def dim_stores(stg_stores: DataFrame) -> DataFrame:
    """Staged stores with the sales region of their province."""
    return stg_stores.withColumn("region", region("province"))


def fact_sales(
    stg_sales: DataFrame,
    stg_loadshedding: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Each staged sale with the outage context of its day.

    A sale matches every calendar row of its date (a date listed twice
    doubles its sales); a date missing from the calendar counts as stage 0,
    0 hours, not scheduled and severity 'None'.
    """
    cal = stg_loadshedding.select(
        F.col("loadshed_date"),
        F.col("stage").alias("_stage"),
        F.col("hours_without_power").alias("_hours"),
        F.col("is_scheduled").alias("_scheduled"),
        F.col("severity_label").alias("_severity"),
    )
    cal = broadcast_if_bounded(cal, max_broadcast_rows)
    joined = stg_sales.join(cal, stg_sales["sale_date"] == cal["loadshed_date"], "left")
    return fact_columns(joined)


def fact_columns(joined: DataFrame) -> DataFrame:
    """Fact columns from sales joined to (_stage, _hours, _scheduled, _severity)."""
    attrs = date_attributes("sale_date")
    return joined.select(
        "sale_id", "sale_date", "store_id", "product_id", "quantity", "unit_price",
        "unit_cost", "revenue", "cogs", "gross_profit",
        F.coalesce(F.col("_stage"), F.lit(0)).alias("loadshed_stage"),
        F.coalesce(F.col("_hours"), F.lit(0)).alias("loadshed_hours"),
        F.coalesce(F.col("_scheduled"), F.lit(False)).alias("was_loadshedding"),
        F.coalesce(F.col("_severity"), F.lit("None")).alias("loadshed_severity"),
        *[c.alias(n) for n, c in attrs.items()],
    ).select(*FACT_SALES_COLUMNS)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """Profit x 100 / revenue, half up to 2 places; NULL at zero or NULL."""
    return F.round(F.try_divide(profit * F.lit(100), revenue), 2).cast("double")


def sales_per_group(fact: DataFrame, keys: tuple[str, ...], measures: list[Column], transactions: str) -> DataFrame:
    """Measures and distinct sale ids (column `transactions`) per group; one row in all without keys.

    Nearly every row has an id of its own. In one aggregation with a distinct
    count each id would carry a copy of every measure through memory and the
    shuffle; apart from them it is only the group and the id.
    """
    totals = fact.groupBy(*keys).agg(*measures)
    ids = fact.where(F.col("sale_id").isNotNull()).select(*keys, "sale_id").distinct()
    counts = ids.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_sales"))
    same_group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = totals.join(counts, reduce(Column.__and__, same_group), "left") if keys else totals.crossJoin(counts)
    return joined.select(*totals.columns, F.coalesce("_sales", F.lit(0)).cast("bigint").alias(transactions))


def monthly_measures() -> list[Column]:
    """The mart's measures over fact rows of one group, without the distinct
    transactions."""
    revenue = F.sum("revenue")
    profit = F.sum("gross_profit")
    return [
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        revenue.cast(MONEY_TOTAL).alias("total_revenue"),
        F.sum("cogs").cast(MONEY_TOTAL).alias("total_cogs"),
        profit.cast(MONEY_TOTAL).alias("total_gross_profit"),
        margin_pct(profit, revenue).alias("gross_margin_pct"),
        F.round(F.avg(F.col("loadshed_stage").cast("double")), 2).alias("avg_loadshed_stage"),
        F.sum("loadshed_hours").cast("bigint").alias("total_loadshed_hours"),
        F.count_if(F.col("was_loadshedding")).cast("bigint").alias("days_with_loadshedding"),
        F.sum(F.when(F.col("is_weekend") == 1, F.col("revenue")).otherwise(F.lit(0)))
        .cast(MONEY_TOTAL).alias("weekend_revenue"),
        F.sum(F.when(F.col("is_weekend") == 0, F.col("revenue")).otherwise(F.lit(0)))
        .cast(MONEY_TOTAL).alias("weekday_revenue"),
    ]


MONTH_KEYS = ("sale_year", "sale_month", "sale_month_name", "store_id")


def monthly_groups(fact: DataFrame) -> DataFrame:
    """The rows of the monthly mart in no particular order."""
    return sales_per_group(fact, MONTH_KEYS, monthly_measures(), "total_transactions").select(*MART_MONTHLY_COLUMNS)


def mart_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per store and month: sales totals, margin, outage measures and the
    weekend split, ordered by year, month and store (NULL store last).

    Outage measures count sales rows, not days: the stage is averaged over
    rows, hours are added once per row and days_with_loadshedding counts
    rows on outage days.
    """
    return monthly_groups(fact).orderBy(
        F.asc_nulls_last("sale_year"), F.asc_nulls_last("sale_month"), F.asc_nulls_last("store_id")
    )


def sales_with_stores(fact: DataFrame, dim_stores: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sales with the attributes of every store row with their store_id;
    orphan sales keep NULL attributes."""
    stores = broadcast_if_bounded(
        dim_stores.select(F.col("store_id").alias("_sid"), "store_name", "city", "province", "region"),
        max_broadcast_rows,
    )
    return fact.join(stores, fact["store_id"] == stores["_sid"], "left").drop("_sid")


def sales_with_products(fact: DataFrame, dim_products: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sales with the attributes of every product row with their product_id;
    the dimension's unit_cost and unit_price become list_cost and list_price."""
    products = broadcast_if_bounded(
        dim_products.select(
            F.col("product_id").alias("_pid"), "product_name", "category",
            F.col("unit_cost").alias("list_cost"), F.col("unit_price").alias("list_price"),
            "margin", "margin_pct", "margin_tier",
        ),
        max_broadcast_rows,
    )
    return fact.join(products, fact["product_id"] == products["_pid"], "left").drop("_pid")


def sales_star(fact: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The fact joined to every matching store and product row; orphan
    sales keep NULL attributes."""
    return sales_with_products(sales_with_stores(fact, dim_stores, max_broadcast_rows), dim_products,
                               max_broadcast_rows)


def dimension_lookup(dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per id: the least non-NULL value of each column among the
    dimension's rows with that id (text compares by code point).

    Joining a fact to this table counts each fact row once even when the
    dimension lists an id twice.
    """
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(c).alias(c) for c in columns])


def with_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: list[str],
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """fact plus looked-up dimension columns (NULL for unknown ids)."""
    look = dimension_lookup(dim, key, columns).withColumnRenamed(key, "_lookup_key")
    look = broadcast_if_bounded(look, max_broadcast_rows)
    return fact.join(look, fact[key] == look["_lookup_key"], "left").drop("_lookup_key")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the dimensions, fact and mart.

DIM_PRODUCTS_CTE = """dim_products AS (
  SELECT *, CASE WHEN margin_pct >= 40 THEN 'High Margin'
                 WHEN margin_pct >= 25 THEN 'Medium Margin'
                 ELSE 'Low Margin' END AS margin_tier
  FROM stg_products
)"""

DIM_STORES_CTE = """dim_stores AS (
  SELECT *, CASE WHEN province IN ('Gauteng', 'Limpopo', 'Mpumalanga', 'North West') THEN 'North'
                 WHEN province IN ('Western Cape', 'Eastern Cape', 'Northern Cape') THEN 'South'
                 WHEN province = 'KwaZulu-Natal' THEN 'East'
                 WHEN province = 'Free State' THEN 'Central'
                 ELSE 'Unknown' END AS region
  FROM stg_stores
)"""

def fact_sales_cte(name: str = "fact_sales", sales: str = "stg_sales") -> str:
    """The fact as a DuckDB CTE over any staged-sales source."""
    return f"""{name} AS (
  SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity, s.unit_price, s.unit_cost,
         s.revenue, s.cogs, s.gross_profit,
         coalesce(l.stage, 0) AS loadshed_stage,
         coalesce(l.hours_without_power, 0) AS loadshed_hours,
         coalesce(l.is_scheduled, false) AS was_loadshedding,
         coalesce(l.severity_label, 'None') AS loadshed_severity,
         CAST(year(s.sale_date) AS INTEGER) AS sale_year,
         CAST(month(s.sale_date) AS INTEGER) AS sale_month,
         strftime(s.sale_date, '%B') AS sale_month_name,
         strftime(s.sale_date, '%A') AS sale_day_of_week,
         CASE WHEN isodow(s.sale_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM {sales} s LEFT JOIN stg_loadshedding l ON s.sale_date = l.loadshed_date
)"""


FACT_SALES_CTE = fact_sales_cte()

MODEL_CTES = STAGING_CTES + [DIM_PRODUCTS_CTE, DIM_STORES_CTE, FACT_SALES_CTE]


def model_sql(select: str, extra_ctes: list[str] | None = None) -> str:
    """A query over the full model chain (landed, staged, dims, fact)."""
    return with_ctes(MODEL_CTES + (extra_ctes or []), select)


MONTHLY_MEASURES_SQL = """count(DISTINCT sale_id) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(cogs) AS DECIMAL(20,2)) AS total_cogs,
       CAST(sum(gross_profit) AS DECIMAL(20,2)) AS total_gross_profit,
       CAST(round(sum(gross_profit) * 100 / nullif(sum(revenue), 0), 2) AS DOUBLE) AS gross_margin_pct,
       round(avg(CAST(loadshed_stage AS DOUBLE)), 2) AS avg_loadshed_stage,
       CAST(sum(loadshed_hours) AS BIGINT) AS total_loadshed_hours,
       CAST(count_if(was_loadshedding) AS BIGINT) AS days_with_loadshedding,
       CAST(sum(CASE WHEN is_weekend = 1 THEN revenue ELSE 0 END) AS DECIMAL(20,2)) AS weekend_revenue,
       CAST(sum(CASE WHEN is_weekend = 0 THEN revenue ELSE 0 END) AS DECIMAL(20,2)) AS weekday_revenue"""

MART_MONTHLY_REVENUE_CTE = f"""mart_monthly_revenue AS (
  SELECT sale_year, sale_month, sale_month_name, store_id,
       {MONTHLY_MEASURES_SQL}
  FROM fact_sales
  GROUP BY sale_year, sale_month, sale_month_name, store_id
)"""

DIM_PRODUCTS_SQL = model_sql("SELECT * FROM dim_products")
DIM_STORES_SQL = model_sql("SELECT * FROM dim_stores")
FACT_SALES_SQL = model_sql("SELECT * FROM fact_sales")
MART_MONTHLY_REVENUE_SQL = model_sql(
    "SELECT * FROM mart_monthly_revenue ORDER BY sale_year, sale_month, store_id",
    [MART_MONTHLY_REVENUE_CTE],
)
SALES_STAR_SQL = model_sql(
    """SELECT f.*, s.store_name, s.city, s.province, s.region,
       p.product_name, p.category, p.unit_cost AS list_cost, p.unit_price AS list_price,
       p.margin, p.margin_pct, p.margin_tier
FROM fact_sales f
LEFT JOIN dim_stores s ON f.store_id = s.store_id
LEFT JOIN dim_products p ON f.product_id = p.product_id"""
)

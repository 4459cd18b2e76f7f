"""Revenue reports over the sales fact and the dimensions.

Dimension attributes are looked up per id as the least non-NULL value among
the dimension's rows with that id, so a store or product listed twice never
multiplies sales. Where the measure is additive, the fact is first reduced
per id (map-side partial aggregation) and the lookup is joined to that much
smaller table; where it counts distinct transactions, the lookup is joined
to the fact through a size-checked broadcast, which needs no shuffle.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.numbers import MONEY_TOTAL, ratio_as_double
from gridmart.operators.marts import margin_pct, model_sql, sales_per_group, with_lookup
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def _revenue() -> Column:
    return F.sum("revenue").cast(MONEY_TOTAL)


def kpi_measures() -> list[Column]:
    """Total revenue, distinct transactions and gross margin %."""
    return [
        _revenue().alias("total_revenue"),
        F.count_distinct("sale_id").cast("bigint").alias("total_transactions"),
        margin_pct(F.sum("gross_profit"), F.sum("revenue")).alias("gross_margin_pct"),
    ]


def revenue_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures. Sales with NULL cogs add revenue but no
    profit to the margin."""
    revenue, _, margin = kpi_measures()
    return sales_per_group(fact, (), [revenue, margin], "total_transactions").select(
        "total_revenue", "total_transactions", "gross_margin_pct")


def slice_sales(
    fact: DataFrame,
    dim_stores: DataFrame | None = None,
    provinces: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    stores: Iterable[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows of a report slice; every given condition must hold.

    A row is in a province slice when some store row with its id has a listed
    province (a semi-join, so each fact row counts once). Date bounds are
    inclusive and also bound sale_year, which prunes a year-partitioned fact.
    """
    out = fact
    if years is not None:
        out = out.where(F.col("sale_year").isin(list(years)))
    if stores is not None:
        out = out.where(F.col("store_id").isin(list(stores)))
    if start is not None:
        out = out.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_year") >= start.year))
    if end is not None:
        out = out.where((F.col("sale_date") <= F.lit(end)) & (F.col("sale_year") <= end.year))
    if provinces is not None:
        if dim_stores is None:
            raise ValueError("a province slice needs the store dimension")
        ids = dim_stores.where(F.col("province").isin(list(provinces))).select("store_id").distinct()
        out = out.join(broadcast_if_bounded(ids, max_broadcast_rows), "store_id", "left_semi")
    return out


def sliced_revenue_kpis(fact: DataFrame, dim_stores: DataFrame | None = None, **slice_args) -> DataFrame:
    """Headline figures of a slice; with no conditions equal to revenue_kpis."""
    return revenue_kpis(slice_sales(fact, dim_stores, **slice_args))


DEFAULT_YEARS = (2023, 2024, 2025)


def monthly_revenue_by_year(fact: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per month, one revenue_YYYY column per listed year."""
    ys = list(years)
    wide = (
        fact.where(F.col("sale_year").isin(ys))
        .groupBy("sale_month")
        .pivot("sale_year", ys)
        .agg(_revenue())
    )
    return wide.select("sale_month", *[F.col(f"`{y}`").cast(MONEY_TOTAL).alias(f"revenue_{y}") for y in ys])


def revenue_by_store(fact: DataFrame, dim_stores: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue and distinct transactions per store, with the store's name."""
    per_store = fact.groupBy("store_id").agg(
        _revenue().alias("revenue"), F.count_distinct("sale_id").cast("bigint").alias("transactions")
    )
    named = with_lookup(per_store, dim_stores, "store_id", ["store_name"], max_broadcast_rows)
    return named.select("store_id", "store_name", "revenue", "transactions")


def best_store(fact: DataFrame, dim_stores: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The store with the highest revenue, ties to the lower store_id."""
    per_store = revenue_by_store(fact, dim_stores, max_broadcast_rows).where(F.col("store_id").isNotNull())
    return per_store.orderBy(F.desc("revenue"), F.asc("store_id")).limit(1).select("store_id", "store_name", "revenue")


def _ranked(df: DataFrame, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w))


def top_products(fact: DataFrame, dim_products: DataFrame, n: int = 10,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The n products with the highest revenue (ties to the lower id)."""
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        _revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    order = [F.desc("revenue"), F.asc("product_id")]
    top = per_product.orderBy(*order).limit(n)
    named = with_lookup(top, dim_products, "product_id", ["product_name"], max_broadcast_rows)
    return _ranked(named, order).select(
        F.col("rank").cast("int"), "product_id", "product_name", "revenue", "units"
    )


def revenue_by_category(fact: DataFrame, dim_products: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue and units per category; unknown products form a NULL category."""
    per_product = fact.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    j = with_lookup(per_product, dim_products, "product_id", ["category"], max_broadcast_rows)
    return j.groupBy("category").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"), F.sum("units").cast("bigint").alias("units")
    )


def product_margin_table(dim_products: DataFrame) -> DataFrame:
    """Products with price, margin and tier, highest margin % first."""
    return dim_products.select(
        "product_id", "product_name", "category", "unit_price", "margin", "margin_pct", "margin_tier"
    ).orderBy(F.desc_nulls_last("margin_pct"), F.asc_nulls_last("product_id"), F.asc_nulls_last("product_name"))


def highest_margin_product(dim_products: DataFrame) -> DataFrame:
    """The product row with the highest margin %, ties to the lower id then name."""
    return (
        dim_products.where(F.col("margin_pct").isNotNull())
        .orderBy(F.desc("margin_pct"), F.asc_nulls_last("product_id"), F.asc_nulls_last("product_name"))
        .limit(1)
        .select("product_id", "product_name", "category", "margin_pct", "margin_tier")
    )


def margin_tier_revenue(fact: DataFrame, dim_products: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue, gross profit and units per margin tier (NULL for unknown products)."""
    per_product = fact.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
        F.sum("quantity").alias("units"),
    )
    j = with_lookup(per_product, dim_products, "product_id", ["margin_tier"], max_broadcast_rows)
    return j.groupBy("margin_tier").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("gross_profit").cast(MONEY_TOTAL).alias("gross_profit"),
        F.sum("units").cast("bigint").alias("units"),
    )


def revenue_by_region_year(fact: DataFrame, dim_stores: DataFrame,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue, transactions and margin per store region and year."""
    rows = fact.select("store_id", "sale_year", "sale_id", "revenue", "gross_profit")
    j = with_lookup(rows, dim_stores, "store_id", ["region"], max_broadcast_rows)
    return j.groupBy("region", "sale_year").agg(
        _revenue().alias("revenue"),
        F.count_distinct("sale_id").cast("bigint").alias("transactions"),
        margin_pct(F.sum("gross_profit"), F.sum("revenue")).alias("gross_margin_pct"),
    )


def province_monthly_revenue(fact: DataFrame, dim_stores: DataFrame,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Monthly revenue and transactions per province (exact, case-sensitive)."""
    rows = fact.select("store_id", "sale_year", "sale_month", "sale_id", "revenue")
    j = with_lookup(rows, dim_stores, "store_id", ["province"], max_broadcast_rows)
    return j.groupBy("province", "sale_year", "sale_month").agg(
        _revenue().alias("revenue"), F.count_distinct("sale_id").cast("bigint").alias("transactions")
    )


def category_monthly_revenue(fact: DataFrame, dim_products: DataFrame,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue and units per product category and month."""
    per = fact.groupBy("product_id", "sale_year", "sale_month").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    j = with_lookup(per, dim_products, "product_id", ["category"], max_broadcast_rows)
    return j.groupBy("category", "sale_year", "sale_month").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"), F.sum("units").cast("bigint").alias("units")
    )


def top_stores_per_month(fact: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue stores of each month, ties to the lower store_id."""
    per = fact.where(F.col("store_id").isNotNull()).groupBy("sale_year", "sale_month", "store_id").agg(
        _revenue().alias("revenue")
    )
    ranked = _ranked(per, [F.desc("revenue"), F.asc("store_id")], ["sale_year", "sale_month"])
    return ranked.where(F.col("rank") <= n).select(
        "sale_year", "sale_month", F.col("rank").cast("int"), "store_id", "revenue"
    )


def store_daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, units, transactions and stage per store and trading day."""
    measures = [_revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
                F.max("loadshed_stage").alias("loadshed_stage")]
    return sales_per_group(fact, ("store_id", "sale_date"), measures, "transactions").select(
        "store_id", "sale_date", "revenue", "units", "transactions", "loadshed_stage")


def store_revenue_by_severity(fact: DataFrame) -> DataFrame:
    """Revenue and trading days per store under each severity."""
    per = fact.groupBy("store_id", "loadshed_severity").agg(
        _revenue().alias("revenue"), F.count_distinct("sale_date").cast("bigint").alias("trading_days")
    )
    return per.withColumn("avg_daily_revenue", ratio_as_double("revenue", "trading_days"))


def severity_revenue_share(fact: DataFrame) -> DataFrame:
    """Share of each year's revenue earned under each severity."""
    per = fact.groupBy("sale_year", "loadshed_severity").agg(
        _revenue().alias("revenue"), F.count_distinct("sale_date").cast("bigint").alias("trading_days")
    )
    year_total = F.sum("revenue").over(Window.partitionBy("sale_year"))
    return per.withColumn("share", ratio_as_double(F.col("revenue"), year_total))


def weekday_revenue_profile(fact: DataFrame) -> DataFrame:
    """Trading days, revenue and mean daily revenue per day of the week."""
    per = fact.groupBy("sale_day_of_week", "is_weekend").agg(
        F.count_distinct("sale_date").cast("bigint").alias("trading_days"), _revenue().alias("revenue")
    )
    return per.withColumn("avg_daily_revenue", ratio_as_double("revenue", "trading_days"))


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    monthly = fact.groupBy("sale_year", "sale_month").agg(_revenue().alias("revenue"))
    prior = monthly.select(
        (F.col("sale_year") + 1).alias("sale_year"), "sale_month", F.col("revenue").alias("prior_year_revenue")
    )
    j = monthly.join(prior, ["sale_year", "sale_month"], "left")
    diff = (F.col("revenue") - F.col("prior_year_revenue")).cast("double") * F.lit(100.0)
    growth = ratio_as_double(diff, "prior_year_revenue")
    return j.select("sale_year", "sale_month", "revenue", "prior_year_revenue", growth.alias("growth_pct"))


def orphan_sale_keys(fact: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Fact store and product ids (NULL included) that match no dimension row."""

    def orphans(key: str, dim: DataFrame, kind: str) -> DataFrame:
        per = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), _revenue().alias("revenue"))
        ids = broadcast_if_bounded(dim.select(key).where(F.col(key).isNotNull()).distinct(), max_broadcast_rows)
        missing = per.join(ids, per[key] == ids[key], "left_anti")
        return missing.select(F.lit(kind).alias("key_type"), F.col(key).alias("key_value"),
                              F.col("rows").cast("bigint"), "revenue")

    return orphans("store_id", dim_stores, "store").unionByName(orphans("product_id", dim_products, "product"))


ACCEPTED_STAGES = tuple(range(0, 7))


def unexpected_stages(fact: DataFrame, accepted: Iterable[int] = ACCEPTED_STAGES) -> DataFrame:
    """Fact stages outside the accepted values, with rows and dates holding them."""
    s = F.col("loadshed_stage")
    return fact.where(s.isNotNull() & ~s.isin(list(accepted))).groupBy("loadshed_stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct("sale_date").cast("bigint").alias("dates")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LOOKUP = """{name} AS (SELECT {key}, min({col}) AS {col} FROM {dim} WHERE {key} IS NOT NULL GROUP BY {key})"""


def _lookup_cte(name: str, dim: str, key: str, col: str) -> str:
    return _LOOKUP.format(name=name, dim=dim, key=key, col=col)


_MARGIN = "CAST(round(sum(gross_profit) * 100 / nullif(sum(revenue), 0), 2) AS DOUBLE)"

REVENUE_KPIS_SQL = model_sql(
    f"""SELECT CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT sale_id) AS total_transactions,
       {_MARGIN} AS gross_margin_pct
FROM fact_sales"""
)
SLICED_REVENUE_KPIS_SQL = REVENUE_KPIS_SQL

MONTHLY_REVENUE_BY_YEAR_SQL = model_sql(
    """SELECT sale_month,
       CAST(sum(revenue) FILTER (WHERE sale_year = 2023) AS DECIMAL(20,2)) AS revenue_2023,
       CAST(sum(revenue) FILTER (WHERE sale_year = 2024) AS DECIMAL(20,2)) AS revenue_2024,
       CAST(sum(revenue) FILTER (WHERE sale_year = 2025) AS DECIMAL(20,2)) AS revenue_2025
FROM fact_sales WHERE sale_year IN (2023, 2024, 2025)
GROUP BY sale_month"""
)

REVENUE_BY_STORE_SQL = model_sql(
    """SELECT f.store_id, l.store_name, f.revenue, f.transactions
FROM (SELECT store_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, count(DISTINCT sale_id) AS transactions
      FROM fact_sales GROUP BY store_id) f
LEFT JOIN store_names l ON f.store_id = l.store_id""",
    [_lookup_cte("store_names", "dim_stores", "store_id", "store_name")],
)

BEST_STORE_SQL = model_sql(
    """SELECT f.store_id, l.store_name, f.revenue
FROM (SELECT store_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM fact_sales
      WHERE store_id IS NOT NULL GROUP BY store_id) f
LEFT JOIN store_names l ON f.store_id = l.store_id
ORDER BY f.revenue DESC, f.store_id LIMIT 1""",
    [_lookup_cte("store_names", "dim_stores", "store_id", "store_name")],
)

TOP_PRODUCTS_SQL = model_sql(
    """SELECT CAST(row_number() OVER (ORDER BY f.revenue DESC, f.product_id) AS INTEGER) AS rank,
       f.product_id, l.product_name, f.revenue, f.units
FROM (SELECT product_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) f
LEFT JOIN product_names l ON f.product_id = l.product_id
QUALIFY rank <= 10""",
    [_lookup_cte("product_names", "dim_products", "product_id", "product_name")],
)

REVENUE_BY_CATEGORY_SQL = model_sql(
    """SELECT l.category, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f LEFT JOIN categories l ON f.product_id = l.product_id
GROUP BY l.category""",
    [_lookup_cte("categories", "dim_products", "product_id", "category")],
)

PRODUCT_MARGIN_TABLE_SQL = model_sql(
    """SELECT product_id, product_name, category, unit_price, margin, margin_pct, margin_tier
FROM dim_products ORDER BY margin_pct DESC NULLS LAST, product_id, product_name"""
)

HIGHEST_MARGIN_PRODUCT_SQL = model_sql(
    """SELECT product_id, product_name, category, margin_pct, margin_tier
FROM dim_products WHERE margin_pct IS NOT NULL
ORDER BY margin_pct DESC, product_id, product_name NULLS LAST LIMIT 1"""
)

MARGIN_TIER_REVENUE_SQL = model_sql(
    """SELECT l.margin_tier, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.gross_profit) AS DECIMAL(20,2)) AS gross_profit, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f LEFT JOIN tiers l ON f.product_id = l.product_id
GROUP BY l.margin_tier""",
    [_lookup_cte("tiers", "dim_products", "product_id", "margin_tier")],
)

REVENUE_BY_REGION_YEAR_SQL = model_sql(
    f"""SELECT l.region, f.sale_year, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT f.sale_id) AS transactions,
       CAST(round(sum(f.gross_profit) * 100 / nullif(sum(f.revenue), 0), 2) AS DOUBLE) AS gross_margin_pct
FROM fact_sales f LEFT JOIN regions l ON f.store_id = l.store_id
GROUP BY l.region, f.sale_year""",
    [_lookup_cte("regions", "dim_stores", "store_id", "region")],
)

PROVINCE_MONTHLY_REVENUE_SQL = model_sql(
    """SELECT l.province, f.sale_year, f.sale_month, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT f.sale_id) AS transactions
FROM fact_sales f LEFT JOIN provinces l ON f.store_id = l.store_id
GROUP BY l.province, f.sale_year, f.sale_month""",
    [_lookup_cte("provinces", "dim_stores", "store_id", "province")],
)

CATEGORY_MONTHLY_REVENUE_SQL = model_sql(
    """SELECT l.category, f.sale_year, f.sale_month, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f LEFT JOIN categories l ON f.product_id = l.product_id
GROUP BY l.category, f.sale_year, f.sale_month""",
    [_lookup_cte("categories", "dim_products", "product_id", "category")],
)

TOP_STORES_PER_MONTH_SQL = model_sql(
    """SELECT sale_year, sale_month, rank, store_id, revenue FROM (
  SELECT sale_year, sale_month, store_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
         CAST(row_number() OVER (PARTITION BY sale_year, sale_month ORDER BY sum(revenue) DESC, store_id) AS INTEGER) AS rank
  FROM fact_sales WHERE store_id IS NOT NULL GROUP BY sale_year, sale_month, store_id)
WHERE rank <= 3"""
)

STORE_DAILY_REVENUE_SQL = model_sql(
    """SELECT store_id, sale_date, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT sale_id) AS transactions,
       max(loadshed_stage) AS loadshed_stage
FROM fact_sales GROUP BY store_id, sale_date"""
)

STORE_REVENUE_BY_SEVERITY_SQL = model_sql(
    """SELECT store_id, loadshed_severity, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT sale_date) AS trading_days,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT sale_date) AS avg_daily_revenue
FROM fact_sales GROUP BY store_id, loadshed_severity"""
)

SEVERITY_REVENUE_SHARE_SQL = model_sql(
    """SELECT sale_year, loadshed_severity, revenue, trading_days,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY sale_year) AS DOUBLE), 0) AS share
FROM (SELECT sale_year, loadshed_severity, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
             count(DISTINCT sale_date) AS trading_days
      FROM fact_sales GROUP BY sale_year, loadshed_severity)"""
)

WEEKDAY_REVENUE_PROFILE_SQL = model_sql(
    """SELECT sale_day_of_week, is_weekend, count(DISTINCT sale_date) AS trading_days,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT sale_date) AS avg_daily_revenue
FROM fact_sales GROUP BY sale_day_of_week, is_weekend"""
)

YOY_MONTHLY_GROWTH_SQL = model_sql(
    """SELECT m.sale_year, m.sale_month, m.revenue, p.revenue AS prior_year_revenue,
       CAST(m.revenue - p.revenue AS DOUBLE) * 100 / nullif(CAST(p.revenue AS DOUBLE), 0) AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.sale_year = m.sale_year - 1 AND p.sale_month = m.sale_month""",
    ["""monthly AS (SELECT sale_year, sale_month, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
       FROM fact_sales GROUP BY sale_year, sale_month)"""],
)

ORPHAN_SALE_KEYS_SQL = model_sql(
    """SELECT 'store' AS key_type, store_id AS key_value, count(*) AS rows,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_stores d WHERE d.store_id = f.store_id)
GROUP BY store_id
UNION ALL
SELECT 'product', product_id, count(*), CAST(sum(revenue) AS DECIMAL(20,2))
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
GROUP BY product_id"""
)

UNEXPECTED_STAGES_SQL = model_sql(
    """SELECT loadshed_stage, count(*) AS rows, count(DISTINCT sale_date) AS dates
FROM fact_sales WHERE loadshed_stage IS NOT NULL AND loadshed_stage NOT BETWEEN 0 AND 6
GROUP BY loadshed_stage"""
)

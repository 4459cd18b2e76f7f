"""Catalogue pricing of sale lines and the revenue consistency check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import MONEY_TOTAL
from gridmart.operators.marts import model_sql
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def price_sales(lines: DataFrame, dim_products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach catalogue price and cost to sale lines and recompute revenue and
    cost of goods exactly. A line matches every product row with its id;
    lines of unknown products are left out."""
    products = broadcast_if_bounded(
        dim_products.select(F.col("product_id").alias("_pid"), "unit_price", "unit_cost"), max_broadcast_rows
    )
    base = lines.select("sale_id", "sale_date", "store_id", "product_id", "quantity")
    j = base.join(products, base["product_id"] == products["_pid"], "inner")
    return j.select(
        "sale_id", "sale_date", "store_id", "product_id", "quantity", "unit_price", "unit_cost",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY_TOTAL).alias("revenue"),
        (F.col("quantity") * F.col("unit_cost")).cast(MONEY_TOTAL).alias("cogs"),
    )


def price_mismatch_sales(stg_sales: DataFrame) -> DataFrame:
    """Staged sales whose revenue is not quantity x unit price (exact)."""
    expected = (F.col("quantity") * F.col("unit_price")).cast(MONEY_TOTAL)
    out = stg_sales.select(
        "sale_id", "sale_date", "store_id", "product_id", "quantity", "unit_price", "revenue",
        expected.alias("expected_revenue"),
    )
    return out.where(F.col("revenue") != F.col("expected_revenue")).withColumn(
        "difference", (F.col("revenue") - F.col("expected_revenue")).cast(MONEY_TOTAL)
    )


PRICE_SALES_SQL = model_sql(
    """SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity, p.unit_price, p.unit_cost,
       CAST(s.quantity * p.unit_price AS DECIMAL(20,2)) AS revenue,
       CAST(s.quantity * p.unit_cost AS DECIMAL(20,2)) AS cogs
FROM stg_sales s JOIN dim_products p ON s.product_id = p.product_id"""
)

PRICE_MISMATCH_SALES_SQL = model_sql(
    """SELECT sale_id, sale_date, store_id, product_id, quantity, unit_price, revenue, expected_revenue,
       CAST(revenue - expected_revenue AS DECIMAL(20,2)) AS difference
FROM (SELECT *, CAST(quantity * unit_price AS DECIMAL(20,2)) AS expected_revenue FROM stg_sales)
WHERE revenue <> expected_revenue"""
)

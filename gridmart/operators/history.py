"""Prices and costs as they were on the day of a sale.

The catalogue holds only present prices, so past ones are read from the sales
themselves. Sales are first reduced to one row per product and day; everything
that runs through a product's days works on that table, so a product that sells
in a third of all rows is no larger there than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridmart.functions.numbers import MONEY_TOTAL
from gridmart.operators.marts import model_sql
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def product_days() -> WindowSpec:
    """The days of a product up to the present one."""
    return Window.partitionBy("product_id").orderBy("sale_date")


def product_price_history(stg_sales: DataFrame) -> DataFrame:
    """Price periods of each product: runs of its trading days with the same price.

    The price of a day is the one most of its rows have, the highest if several do; rows without a
    price only count when the whole day has none, which gives a period without price. A period ends
    the day before the next begins and the last stays open (valid_to NULL). sales_rows counts the
    product's rows in the period at whatever price. Sales without a product are left out.
    """
    offers = stg_sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "sale_date", "unit_price").agg(
        F.count(F.lit(1)).alias("n"))
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("n", "unit_price"))
    days = offers.groupBy("product_id", "sale_date").agg(F.max(priced)["unit_price"].alias("price"), F.sum("n").alias("n"))
    begins = (F.row_number().over(product_days()) == 1) | ~F.col("price").eqNullSafe(F.lag("price").over(product_days()))
    runs = days.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(product_days()))
    periods = runs.groupBy("product_id", "period").agg(
        F.min("sale_date").alias("valid_from"), F.first("price").alias("price"), F.sum("n").cast("bigint").alias("sales_rows"))
    order = Window.partitionBy("product_id").orderBy("valid_from")
    before = F.lag("price").over(order).cast("double")
    return periods.select(
        "product_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "price", "sales_rows",
        (F.try_divide(F.col("price").cast("double") - before, before) * 100).alias("change_pct"),
    )


def price_sales_by_day(lines: DataFrame, history: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sale lines with the price their product had on the day of sale and the revenue at that price.

    Periods neither overlap nor leave gaps, so each line meets one period at most. Lines of products
    or days that no period covers keep NULL.
    """
    periods = broadcast_if_bounded(
        history.select(F.col("product_id").alias("_pid"), "valid_from", "valid_to", F.col("price").alias("valid_price")),
        max_broadcast_rows)
    valid = (F.col("product_id") == F.col("_pid")) & (F.col("sale_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("sale_date") <= F.col("valid_to")))
    base = lines.select("sale_id", "sale_date", "store_id", "product_id", "quantity", "unit_price", "revenue")
    return base.join(periods, valid, "left").select(
        *base.columns, "valid_price", (F.col("quantity") * F.col("valid_price")).cast(MONEY_TOTAL).alias("valid_revenue"))


def recover_missing_costs(stg_sales: DataFrame) -> DataFrame:
    """Every staged sale with its cost of goods, completed where it is missing.

    A sale without cogs takes its own unit cost ('line'), else the one its product had on the latest
    day up to the sale on which any sale has one, the highest of that day ('past'), else none
    ('none'). Later sales never change a row. Only rows that lack both costs meet the costs of the
    past, and they find theirs by product and day, since each trading day carries the latest cost on.
    """
    known = stg_sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "sale_date").agg(F.max("unit_cost").alias("day_cost"))
    carried = known.select("product_id", "sale_date", F.last("day_cost", ignorenulls=True).over(product_days()).alias("past_cost"))
    sales = stg_sales.select("sale_id", "sale_date", "store_id", "product_id", "quantity", "revenue", "unit_cost", "cogs", "gross_profit")
    lacking = F.col("cogs").isNull() & F.col("unit_cost").isNull()
    own = sales.where(~lacking).withColumn("cost_source", F.when(F.col("cogs").isNull(), "line").otherwise("own"))
    past = sales.where(lacking).join(carried.where("past_cost IS NOT NULL"), ["product_id", "sale_date"], "left")
    past = past.withColumn("unit_cost", F.col("past_cost")).withColumn(
        "cost_source", F.when(F.col("past_cost").isNull(), "none").otherwise("past"))
    cogs = F.coalesce(F.col("cogs").cast(MONEY_TOTAL), (F.col("quantity") * F.col("unit_cost")).cast(MONEY_TOTAL))
    profit = F.coalesce(F.col("gross_profit").cast(MONEY_TOTAL), (F.col("revenue") - cogs).cast(MONEY_TOTAL))
    return own.unionByName(past.select(own.columns)).select(
        "sale_id", "sale_date", "store_id", "product_id", "quantity", "revenue", "unit_cost",
        cogs.alias("cogs"), profit.alias("gross_profit"), "cost_source")


PRICE_HISTORY_CTES = [
    """price_days AS (
  SELECT product_id, sale_date, arg_max(unit_price, (n, unit_price)) FILTER (WHERE unit_price IS NOT NULL) AS price, sum(n) AS n
  FROM (SELECT product_id, sale_date, unit_price, count(*) AS n FROM stg_sales WHERE product_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)""",
    """price_runs AS (
  SELECT *, sum(new) OVER (PARTITION BY product_id ORDER BY sale_date) AS period
  FROM (SELECT *, CASE WHEN row_number() OVER d = 1 OR price IS DISTINCT FROM lag(price) OVER d THEN 1 ELSE 0 END AS new
        FROM price_days WINDOW d AS (PARTITION BY product_id ORDER BY sale_date))
)""",
    """price_history AS (
  SELECT product_id, valid_from, CAST(lead(valid_from) OVER p - INTERVAL 1 DAY AS DATE) AS valid_to, price, sales_rows,
         (CAST(price AS DOUBLE) - lag(price) OVER p) / nullif(CAST(lag(price) OVER p AS DOUBLE), 0) * 100 AS change_pct
  FROM (SELECT product_id, period, min(sale_date) AS valid_from, any_value(price) AS price, CAST(sum(n) AS BIGINT) AS sales_rows
        FROM price_runs GROUP BY ALL)
  WINDOW p AS (PARTITION BY product_id ORDER BY valid_from)
)""",
]

PRODUCT_PRICE_HISTORY_SQL = model_sql("SELECT * FROM price_history", PRICE_HISTORY_CTES)

PRICE_SALES_BY_DAY_SQL = model_sql(
    """SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity, s.unit_price, s.revenue, h.price AS valid_price,
       CAST(s.quantity * h.price AS DECIMAL(20,2)) AS valid_revenue
FROM stg_sales s ASOF LEFT JOIN price_history h ON s.product_id = h.product_id AND s.sale_date >= h.valid_from""",
    PRICE_HISTORY_CTES,
)

RECOVER_MISSING_COSTS_SQL = model_sql(
    """SELECT sale_id, sale_date, store_id, product_id, quantity, revenue, cost AS unit_cost,
       CAST(coalesce(cogs, quantity * cost) AS DECIMAL(20,2)) AS cogs,
       CAST(revenue - coalesce(cogs, quantity * cost) AS DECIMAL(20,2)) AS gross_profit,
       CASE WHEN cogs IS NOT NULL THEN 'own' WHEN unit_cost IS NOT NULL THEN 'line' WHEN cost IS NOT NULL THEN 'past' ELSE 'none' END AS cost_source
FROM (SELECT s.*, CASE WHEN s.cogs IS NOT NULL THEN s.unit_cost ELSE coalesce(s.unit_cost, c.day_cost) END AS cost
      FROM stg_sales s ASOF LEFT JOIN
           (SELECT product_id, sale_date, max(unit_cost) AS day_cost FROM stg_sales WHERE unit_cost IS NOT NULL GROUP BY ALL) c
        ON s.product_id = c.product_id AND s.sale_date >= c.sale_date)"""
)

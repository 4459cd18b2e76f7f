"""A small summary of the sales fact that answers any set of stores and months.

Sums add up over stores and months, but distinct transactions don't: a sale_id
may occur in several of them. The summary therefore keeps a sketch of the ids
per store and month. Sketches merge without counting an id twice, so headline
figures of any slice come from the summary alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import MONEY_TOTAL, ratio_as_double
from gridmart.operators.marts import model_sql, with_lookup
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS

# 2^16 registers: a standard error of 0.4 %, at most 64 KiB per store and month.
SKETCH_BITS = 16


def summarise_store_months(fact: DataFrame) -> DataFrame:
    """One row per store and month: revenue, gross profit and a sketch of the sale ids."""
    return fact.groupBy("store_id", "sale_year", "sale_month").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("gross_profit").cast(MONEY_TOTAL).alias("gross_profit"),
        F.hll_sketch_agg("sale_id", SKETCH_BITS).alias("sale_ids"),
    )


def merged() -> list[Column]:
    """Aggregates that merge summary rows into one of the same form."""
    return [
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("gross_profit").cast(MONEY_TOTAL).alias("gross_profit"),
        F.hll_union_agg("sale_ids").alias("sale_ids"),
    ]


def headline_figures() -> list[Column]:
    """Revenue, gross margin % and estimated distinct transactions of merged summary rows."""
    return [
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        (ratio_as_double("gross_profit", "revenue") * 100).alias("gross_margin_pct"),
        F.coalesce(F.hll_sketch_estimate("sale_ids"), F.lit(0)).cast("bigint").alias("transactions"),
    ]


def province_trailing_months(summary: DataFrame, dim_stores: DataFrame, months: int = 12,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Headline figures per province over the `months` months up to each month.

    Every calendar month from a province's first to its last with sales has a row, those without
    sales included; its column months counts the months of the window that have sales. Sales of
    unknown stores form a province of their own (NULL).
    """
    month = (F.col("sale_year") * 12 + F.col("sale_month") - 1).alias("month")
    stores = with_lookup(summary, dim_stores, "store_id", ["province"], max_broadcast_rows)
    by_month = stores.groupBy("province", month).agg(*merged())
    span = by_month.groupBy("province").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select("province", F.explode(F.sequence("first", "last")).alias("month"), "last")
    # Each month counts in its own window and in those of the months after it.
    spread = by_month.withColumn("month", F.explode(F.sequence("month", F.col("month") + (months - 1))))
    windows = spread.groupBy("province", "month").agg(F.count(F.lit(1)).alias("months"), *merged())
    same = every["province"].eqNullSafe(windows["province"]) & (every["month"] == windows["month"])
    return every.join(windows, same, "left").select(
        every["province"], F.floor(every["month"] / 12).cast("int").alias("sale_year"),
        (every["month"] % 12 + 1).cast("int").alias("sale_month"),
        F.coalesce("months", F.lit(0)).cast("int").alias("months"), *headline_figures())


# Counts transactions exactly; the Spark version estimates them.
PROVINCE_TRAILING_MONTHS_SQL = model_sql(
    """SELECT e.province, CAST(e.month // 12 AS INTEGER) AS sale_year, CAST(e.month % 12 + 1 AS INTEGER) AS sale_month,
       CAST(count(DISTINCT f.month) AS INTEGER) AS months, CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.gross_profit) AS DOUBLE) / nullif(CAST(sum(f.revenue) AS DOUBLE), 0) * 100 AS gross_margin_pct,
       count(DISTINCT f.sale_id) AS transactions
FROM (SELECT province, unnest(range(min(month), max(month) + 1)) AS month FROM province_sales GROUP BY province) e
LEFT JOIN province_sales f ON e.province IS NOT DISTINCT FROM f.province AND f.month BETWEEN e.month - 11 AND e.month
GROUP BY e.province, e.month""",
    ["""province_sales AS (
  SELECT s.province, f.sale_year * 12 + f.sale_month - 1 AS month, f.sale_id, f.revenue, f.gross_profit
  FROM fact_sales f LEFT JOIN (SELECT store_id, min(province) AS province FROM dim_stores GROUP BY store_id) s ON f.store_id = s.store_id
)"""],
)

"""Reconcile reported revenue with the revenue of current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import MONEY_TOTAL
from gridmart.operators.deliveries import CURRENT_SALES_CTE, LATEST_VERSIONS_CTE, upsert_sales_versions
from gridmart.operators.marts import model_sql
from gridmart.operators.staging import stage_sales_rows, stg_sales_cte


def monthly_revenue_bridge(landed_sales: DataFrame, stg_loadshedding: DataFrame) -> DataFrame:
    """Per month, what the sales fact reports and what it is made of: revenue
    of current sales, rows that later versions or copies supersede, sales
    without a current version, and sales counted again because the calendar
    lists their date more than once. The parts add up to the cent.

    Staged rows are reduced to one per sale id and date before they meet the
    current versions, so an id that is repeated very often is no hot key.
    """
    staged = stage_sales_rows(landed_sales).groupBy("sale_id", "sale_date").agg(F.sum("revenue").alias("staged"))
    current = stage_sales_rows(upsert_sales_versions(landed_sales)).select(
        "sale_id", F.col("sale_date").alias("current_date"), F.col("revenue").alias("current")
    )
    rows = staged.join(current, "sale_id", "left")
    # A current sale is one of the staged rows, so its date is among its id's.
    days = rows.groupBy("sale_date").agg(
        F.sum("staged").alias("staged"),
        F.sum(F.when(F.col("sale_date") == F.col("current_date"), F.col("current"))).alias("current"),
        F.sum(F.when(F.col("current_date").isNull(), F.col("staged"))).alias("unresolved"),
    )
    listed = stg_loadshedding.groupBy(F.col("loadshed_date").alias("sale_date")).agg(F.count(F.lit(1)).alias("times"))
    again = F.col("staged") * (F.coalesce("times", F.lit(1)) - 1)
    months = days.join(listed, "sale_date", "left").groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TOTAL).alias(name)
          for name, c in (("staged", "staged"), ("current_revenue", "current"), ("unresolved_revenue", "unresolved"), ("calendar_repeats", again)))
    )
    return months.select(
        "sale_year", "sale_month", (F.col("staged") + F.col("calendar_repeats")).cast(MONEY_TOTAL).alias("reported_revenue"), "current_revenue",
        (F.col("staged") - F.col("current_revenue") - F.col("unresolved_revenue")).cast(MONEY_TOTAL).alias("superseded_revenue"),
        "unresolved_revenue", "calendar_repeats",
    )


MONTHLY_REVENUE_BRIDGE_SQL = model_sql(
    """SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(sum(reported) AS DECIMAL(20,2)) AS reported_revenue, CAST(sum(valid) AS DECIMAL(20,2)) AS current_revenue,
       CAST(sum(staged) - sum(valid) - sum(unresolved) AS DECIMAL(20,2)) AS superseded_revenue,
       CAST(sum(unresolved) AS DECIMAL(20,2)) AS unresolved_revenue, CAST(sum(reported) - sum(staged) AS DECIMAL(20,2)) AS calendar_repeats
FROM (SELECT sale_date, revenue AS reported, 0 AS staged, 0 AS valid, 0 AS unresolved FROM fact_sales
      UNION ALL
      SELECT sale_date, 0, revenue, 0, CASE WHEN sale_id IN (SELECT sale_id FROM stg_current) THEN 0 ELSE revenue END FROM stg_sales
      UNION ALL
      SELECT sale_date, 0, 0, revenue, 0 FROM stg_current)
GROUP BY 1, 2""",
    [LATEST_VERSIONS_CTE, CURRENT_SALES_CTE, stg_sales_cte("stg_current", "current_sales", loaded_at=False)],
)

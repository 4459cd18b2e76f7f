"""Outage calendar operators: date spine, schedule expansion and calendar audits.

All tables here are bounded by the number of days in the studied period, not
by sales volume. Row-ordered steps (streaks) therefore run as windows over a
days-bounded table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.functions.labels import severity_label
from gridmart.operators.staging import STAGING_CTES
from gridmart.operators.sqlbase import with_ctes
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

DEFAULT_START = date(2023, 1, 1)
DEFAULT_END = date(2025, 12, 31)
MIN_STAGE, MAX_STAGE = 0, 6


def date_spine(spark: SparkSession, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """One row per date from start to end, both included; empty if start > end.

    Dates are generated from a distributed range, so a long spine is split
    across tasks instead of being exploded from one row.
    """
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def expand_outage_schedule(
    spark: SparkSession,
    outage_months: DataFrame,
    stage_adjustments: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Daily calendar from the monthly plan plus daily adjustments.

    stage = planned stage of the month (0 if none) + the day's delta (0 if
    none), kept within 0-6; hours = 2 x stage; scheduled = stage > 0.
    """
    spine = date_spine(spark, start, end).withColumn("_ym", F.date_format("date", "yyyy-MM"))
    months = broadcast_if_bounded(
        outage_months.select(F.col("year_month").alias("_ym"), F.col("planned_stage").alias("_planned")),
        max_broadcast_rows,
    )
    adj = broadcast_if_bounded(
        stage_adjustments.select(F.col("adj_date"), F.col("delta").alias("_delta")), max_broadcast_rows
    )
    j = spine.join(months, "_ym", "left").join(adj, spine["date"] == adj["adj_date"], "left")
    raw_stage = F.coalesce(F.col("_planned"), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0))
    stage = F.least(F.lit(MAX_STAGE), F.greatest(F.lit(MIN_STAGE), raw_stage)).cast("int")
    return j.select(
        "date",
        stage.alias("stage"),
        (stage * 2).cast("int").alias("hours_without_power"),
        (stage > 0).alias("scheduled"),
        severity_label(stage).alias("severity_label"),
    )


def published_days(stg_loadshedding: DataFrame) -> DataFrame:
    """Per published date: row count, distinct stages, largest stage, and the
    hours and flag of the date (meaningful when it has one row)."""
    return stg_loadshedding.groupBy("loadshed_date").agg(
        F.count(F.lit(1)).alias("published_rows"),
        F.count_distinct("stage").alias("stage_values"),
        F.max("stage").alias("published_stage"),
        F.max("hours_without_power").alias("_hours"),
        F.max(F.col("is_scheduled").cast("int")).alias("_scheduled"),
    )


def calendar_coverage(
    spark: SparkSession,
    stg_loadshedding: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Per month of the spine: days, covered, missing, repeated and
    conflicting (two or more distinct stages) dates."""
    spine = date_spine(spark, start, end)
    pub = published_days(stg_loadshedding)
    j = spine.join(pub, spine["date"] == pub["loadshed_date"], "left")
    rows = F.coalesce(F.col("published_rows"), F.lit(0))
    out = j.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if(rows >= 1).cast("bigint").alias("covered_days"),
        F.count_if(rows >= 2).cast("bigint").alias("repeated_days"),
        F.count_if(F.coalesce(F.col("stage_values"), F.lit(0)) >= 2).cast("bigint").alias("conflicting_days"),
    )
    return out.select(
        "year", "month", "days", "covered_days",
        (F.col("days") - F.col("covered_days")).alias("missing_days"),
        "repeated_days", "conflicting_days",
    )


def calendar_plan_mismatches(stg_loadshedding: DataFrame, schedule: DataFrame) -> DataFrame:
    """Dates of the planned schedule where the published calendar departs
    from it, with the first issue that applies: missing, repeated,
    stage_differs, hours_differ or scheduled_differs."""
    pub = published_days(stg_loadshedding)
    j = schedule.select(F.col("date"), F.col("stage").alias("planned_stage")).join(
        pub, F.col("date") == pub["loadshed_date"], "left"
    )
    rows = F.coalesce(F.col("published_rows"), F.lit(0))
    ps = F.col("published_stage")
    hours = F.col("_hours")
    sched = F.col("_scheduled")
    issue = (
        F.when(rows == 0, F.lit("missing"))
        .when(rows > 1, F.lit("repeated"))
        .when(~ps.eqNullSafe(F.col("planned_stage")), F.lit("stage_differs"))
        .when(hours.isNull() | ~hours.eqNullSafe(ps * 2), F.lit("hours_differ"))
        .when(sched.isNull() | ~sched.eqNullSafe((ps > 0).cast("int")), F.lit("scheduled_differs"))
    )
    return j.select(
        "date", issue.alias("issue"), F.col("planned_stage").cast("int"), ps.cast("int").alias("published_stage"),
        rows.cast("bigint").alias("published_rows"),
    ).where(F.col("issue").isNotNull())


def worst_outage_period(stg_loadshedding: DataFrame, n: int = 2) -> DataFrame:
    """The n months with the highest mean daily stage (rows count per row),
    ties to the earlier month."""
    d = F.col("loadshed_date")
    months = stg_loadshedding.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.avg(F.col("stage").cast("double")).alias("avg_daily_stage"),
        F.max("stage").alias("peak_stage"),
        F.coalesce(F.sum("hours_without_power"), F.lit(0)).cast("bigint").alias("total_hours"),
    )
    order = [F.desc_nulls_last("avg_daily_stage"), F.asc("year"), F.asc("month")]
    top = months.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "year", "month", "avg_daily_stage", "peak_stage", "total_hours")


def outage_streaks(stg_loadshedding: DataFrame, threshold: int = 4) -> DataFrame:
    """Maximal runs of consecutive dates with stage >= threshold.

    A date's stage is the largest among its rows and its hours the largest
    (NULL as 0); a date missing from the calendar ends a run. Consecutive
    dates share date - row_number, which keys each run.
    """
    per_date = stg_loadshedding.groupBy("loadshed_date").agg(
        F.max("stage").alias("stage"),
        F.max(F.coalesce(F.col("hours_without_power"), F.lit(0))).alias("hours"),
    )
    heavy = per_date.where(F.col("stage") >= threshold)
    keyed = heavy.withColumn(
        "_run", F.date_sub(F.col("loadshed_date"), F.row_number().over(Window.orderBy("loadshed_date")).cast("int"))
    )
    return keyed.groupBy("_run").agg(
        F.min("loadshed_date").alias("start_date"),
        F.max("loadshed_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("stage").cast("int").alias("peak_stage"),
        F.sum("hours").cast("bigint").alias("total_hours"),
    ).drop("_run")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCHEDULE_CTE = """schedule AS (
  SELECT d.date, s.stage, s.stage * 2 AS hours_without_power, s.stage > 0 AS scheduled,
         CASE WHEN s.stage = 0 THEN 'None' WHEN s.stage <= 2 THEN 'Low'
              WHEN s.stage <= 4 THEN 'Medium' ELSE 'High' END AS severity_label
  FROM (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) d,
  LATERAL (SELECT CAST(least(6, greatest(0,
        coalesce((SELECT planned_stage FROM outage_months m WHERE m.year_month = strftime(d.date, '%Y-%m')), 0)
      + coalesce((SELECT delta FROM stage_adjustments a WHERE a.adj_date = d.date), 0))) AS INTEGER) AS stage) s
)"""

EXPAND_OUTAGE_SCHEDULE_SQL = with_ctes([SCHEDULE_CTE], "SELECT * FROM schedule")

PUBLISHED_CTE = """published AS (
  SELECT loadshed_date, count(*) AS published_rows, count(DISTINCT stage) AS stage_values,
         max(stage) AS published_stage, max(hours_without_power) AS hours,
         max(CAST(is_scheduled AS INTEGER)) AS sched
  FROM stg_loadshedding GROUP BY loadshed_date
)"""

CALENDAR_COVERAGE_SQL = with_ctes(
    STAGING_CTES + [SCHEDULE_CTE, PUBLISHED_CTE],
    """SELECT CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
       count(*) AS days,
       count(*) FILTER (WHERE coalesce(p.published_rows, 0) >= 1) AS covered_days,
       count(*) FILTER (WHERE coalesce(p.published_rows, 0) = 0) AS missing_days,
       count(*) FILTER (WHERE coalesce(p.published_rows, 0) >= 2) AS repeated_days,
       count(*) FILTER (WHERE coalesce(p.stage_values, 0) >= 2) AS conflicting_days
FROM schedule s LEFT JOIN published p ON s.date = p.loadshed_date
GROUP BY 1, 2""",
)

CALENDAR_PLAN_MISMATCHES_SQL = with_ctes(
    STAGING_CTES + [SCHEDULE_CTE, PUBLISHED_CTE],
    """SELECT * FROM (
  SELECT s.date,
         CASE WHEN coalesce(p.published_rows, 0) = 0 THEN 'missing'
              WHEN p.published_rows > 1 THEN 'repeated'
              WHEN p.published_stage IS DISTINCT FROM s.stage THEN 'stage_differs'
              WHEN p.hours IS NULL OR p.hours IS DISTINCT FROM p.published_stage * 2 THEN 'hours_differ'
              WHEN p.sched IS NULL OR p.sched IS DISTINCT FROM CAST(p.published_stage > 0 AS INTEGER)
                THEN 'scheduled_differs'
         END AS issue,
         s.stage AS planned_stage, p.published_stage, CAST(coalesce(p.published_rows, 0) AS BIGINT) AS published_rows
  FROM schedule s LEFT JOIN published p ON s.date = p.loadshed_date)
WHERE issue IS NOT NULL""",
)

WORST_OUTAGE_PERIOD_SQL = with_ctes(
    STAGING_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY avg_daily_stage DESC NULLS LAST, year, month) AS INTEGER) AS rank, *
FROM (SELECT CAST(year(loadshed_date) AS INTEGER) AS year, CAST(month(loadshed_date) AS INTEGER) AS month,
             avg(CAST(stage AS DOUBLE)) AS avg_daily_stage, max(stage) AS peak_stage,
             CAST(coalesce(sum(hours_without_power), 0) AS BIGINT) AS total_hours
      FROM stg_loadshedding GROUP BY 1, 2)
QUALIFY rank <= 2""",
)

OUTAGE_STREAKS_SQL = with_ctes(
    STAGING_CTES,
    """SELECT min(loadshed_date) AS start_date, max(loadshed_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(stage) AS peak_stage, CAST(sum(hours) AS BIGINT) AS total_hours
FROM (SELECT loadshed_date, stage, hours,
             loadshed_date - CAST(row_number() OVER (ORDER BY loadshed_date) AS INTEGER) AS run
      FROM (SELECT loadshed_date, max(stage) AS stage, max(coalesce(hours_without_power, 0)) AS hours
            FROM stg_loadshedding GROUP BY loadshed_date)
      WHERE stage >= 4)
GROUP BY run""",
)

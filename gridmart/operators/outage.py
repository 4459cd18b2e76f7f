"""Outage-impact reports at the grain of trading days.

A trading date is a sale_date present in the fact. Its daily revenue is the
sum of revenue over its fact rows, its stage and hours the largest among
them. Every report here first reduces the fact to one row per day (or per
store and day, or product and day) with partial aggregation, so everything
after that works on a table bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.labels import severity_label
from gridmart.functions.numbers import MONEY_TOTAL, mean_as_double
from gridmart.operators.marts import model_sql, with_lookup
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

DEFAULT_THRESHOLD = 4


def daily_revenue(fact: DataFrame) -> DataFrame:
    """One row per trading date: revenue, stage and hours of the day."""
    return fact.groupBy("sale_date").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.max("loadshed_stage").alias("loadshed_stage"),
        F.max("loadshed_hours").alias("loadshed_hours"),
    )


def daily_revenue_vs_outage(fact: DataFrame) -> DataFrame:
    """Daily revenue beside the day's stage and hours."""
    return daily_revenue(fact)


def avg_revenue_by_stage(fact: DataFrame) -> DataFrame:
    """Trading days and mean daily revenue per stage; days missing from
    the calendar count as stage 0."""
    return daily_revenue(fact).groupBy("loadshed_stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        mean_as_double("revenue").alias("avg_daily_revenue"),
    )


def monthly_revenue_with_stage(fact: DataFrame) -> DataFrame:
    """Monthly revenue with day-level outage measures; each date counts once."""
    d = daily_revenue(fact)
    return d.groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")).agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.avg(F.col("loadshed_stage").cast("double")).alias("avg_daily_stage"),
        F.count_if(F.col("loadshed_stage") > 0).cast("bigint").alias("outage_days"),
        F.sum("loadshed_hours").cast("bigint").alias("outage_hours"),
    )


def revenue_gap(high: str, none: str) -> list:
    """Difference of two means and the unrounded % change, from the column names of the means."""
    diff = F.col(high) - F.col(none)
    pct = F.when(F.col(none) != 0, diff / F.col(none) * F.lit(100.0))
    return [diff.alias("difference"), pct.alias("pct_change")]


def high_stage_revenue_gap(fact: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Mean daily revenue at stage >= threshold against stage 0, with the
    difference and the unrounded % change."""
    d = daily_revenue(fact)
    s = F.col("loadshed_stage")
    out = d.agg(
        mean_as_double(F.when(s >= threshold, F.col("revenue"))).alias("high_stage_avg"),
        mean_as_double(F.when(s == 0, F.col("revenue"))).alias("no_outage_avg"),
    )
    return out.select("high_stage_avg", "no_outage_avg", *revenue_gap("high_stage_avg", "no_outage_avg"))


def revenue_drop_by_stage(fact: DataFrame) -> DataFrame:
    """% fall of mean daily revenue at each stage against stage 0.

    The baseline is spread with a window over the per-stage table, which has
    one row per stage value.
    """
    by_stage = avg_revenue_by_stage(fact)
    baseline = F.max(F.when(F.col("loadshed_stage") == 0, F.col("avg_daily_revenue"))).over(Window.partitionBy())
    with_base = by_stage.withColumn("baseline", F.nullif(baseline, F.lit(0.0)))
    drop = (F.col("baseline") - F.col("avg_daily_revenue")) / F.col("baseline") * F.lit(100.0)
    return with_base.select("loadshed_stage", "days", "avg_daily_revenue", "baseline", drop.alias("drop_pct"))


def store_days(fact: DataFrame) -> DataFrame:
    """Revenue and stage of each known store's trading days."""
    return fact.where(F.col("store_id").isNotNull()).groupBy("store_id", "sale_date").agg(
        F.sum("revenue").alias("revenue"), F.max("loadshed_stage").alias("stage")
    )


def side_measures(threshold: int) -> list:
    """Days and mean daily revenue at heavy stages and at stage 0, over store_days."""
    s = F.col("stage")
    return [
        F.count_if(s >= threshold).cast("bigint").alias("high_days"),
        F.count_if(s == 0).cast("bigint").alias("no_outage_days"),
        mean_as_double(F.when(s >= threshold, F.col("revenue"))).alias("high_stage_avg"),
        mean_as_double(F.when(s == 0, F.col("revenue"))).alias("no_outage_avg"),
    ]


def store_outage_impact(fact: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per store: days and mean daily revenue at heavy stages against stage 0."""
    per_store = store_days(fact).groupBy("store_id").agg(*side_measures(threshold))
    return per_store.select(
        "store_id", "high_days", "no_outage_days", "high_stage_avg", "no_outage_avg",
        *revenue_gap("high_stage_avg", "no_outage_avg"),
    )


def product_outage_sensitivity(fact: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per product: mean daily units on heavy days against days without
    outages, and the lift between them. Day counts are over all trading
    dates, the same for every product."""
    s = F.col("loadshed_stage")
    all_days = Window.partitionBy()
    days = (
        daily_revenue(fact)
        .select("sale_date", "loadshed_stage")
        .withColumn("high_days", F.sum(F.when(s >= threshold, 1).otherwise(0)).over(all_days).cast("bigint"))
        .withColumn("no_outage_days", F.sum(F.when(s == 0, 1).otherwise(0)).over(all_days).cast("bigint"))
    )
    per = fact.where(F.col("product_id").isNotNull()).groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("units")
    )
    j = per.join(days, "sale_date")
    agg = j.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(s >= threshold, F.col("units"))), F.lit(0)).alias("units_high"),
        F.coalesce(F.sum(F.when(s == 0, F.col("units"))), F.lit(0)).alias("units_none"),
        F.max("high_days").alias("high_days"),
        F.max("no_outage_days").alias("no_outage_days"),
    )
    avg_high = F.when(F.col("high_days") > 0, F.col("units_high") / F.col("high_days"))
    avg_none = F.when(F.col("no_outage_days") > 0, F.col("units_none") / F.col("no_outage_days"))
    out = agg.select(
        "product_id", "high_days", "no_outage_days",
        avg_high.cast("double").alias("avg_units_high"), avg_none.cast("double").alias("avg_units_none"),
    )
    lift = F.when(F.col("avg_units_none") != 0, F.col("avg_units_high") / F.col("avg_units_none") - F.lit(1.0))
    return out.withColumn("lift", lift)


def stage_revenue_regression(fact: DataFrame) -> DataFrame:
    """Least-squares line of daily revenue on stage over all trading dates."""
    d = daily_revenue(fact).select(
        F.col("loadshed_stage").cast("double").alias("x"), F.col("revenue").cast("double").alias("y")
    )
    stats = d.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return stats.select(
        "days",
        slope.alias("slope"),
        F.when(F.col("vx") > 0, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
        .alias("r_squared"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DAILY_CTE = """daily AS (
  SELECT sale_date, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
         max(loadshed_stage) AS loadshed_stage, max(loadshed_hours) AS loadshed_hours
  FROM fact_sales GROUP BY sale_date
)"""


def daily_sql(select: str) -> str:
    return model_sql(select, [DAILY_CTE])


DAILY_REVENUE_VS_OUTAGE_SQL = daily_sql("SELECT * FROM daily")

AVG_REVENUE_BY_STAGE_SQL = daily_sql(
    """SELECT loadshed_stage, count(*) AS days, CAST(avg(revenue) AS DOUBLE) AS avg_daily_revenue
FROM daily GROUP BY loadshed_stage"""
)

MONTHLY_REVENUE_WITH_STAGE_SQL = daily_sql(
    """SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       avg(CAST(loadshed_stage AS DOUBLE)) AS avg_daily_stage,
       count(*) FILTER (WHERE loadshed_stage > 0) AS outage_days,
       CAST(sum(loadshed_hours) AS BIGINT) AS outage_hours
FROM daily GROUP BY 1, 2"""
)

HIGH_STAGE_REVENUE_GAP_SQL = daily_sql(
    """SELECT high_stage_avg, no_outage_avg, high_stage_avg - no_outage_avg AS difference,
       CASE WHEN no_outage_avg <> 0 THEN (high_stage_avg - no_outage_avg) / no_outage_avg * 100.0 END AS pct_change
FROM (SELECT CAST(avg(revenue) FILTER (WHERE loadshed_stage >= 4) AS DOUBLE) AS high_stage_avg,
             CAST(avg(revenue) FILTER (WHERE loadshed_stage = 0) AS DOUBLE) AS no_outage_avg
      FROM daily)"""
)

REVENUE_DROP_BY_STAGE_SQL = daily_sql(
    """SELECT loadshed_stage, days, avg_daily_revenue, baseline,
       (baseline - avg_daily_revenue) / baseline * 100.0 AS drop_pct
FROM (SELECT *, nullif(max(CASE WHEN loadshed_stage = 0 THEN avg_daily_revenue END) OVER (), 0) AS baseline
      FROM (SELECT loadshed_stage, count(*) AS days, CAST(avg(revenue) AS DOUBLE) AS avg_daily_revenue
            FROM daily GROUP BY loadshed_stage))"""
)

STORE_OUTAGE_IMPACT_SQL = model_sql(
    """SELECT store_id, high_days, no_outage_days, high_stage_avg, no_outage_avg,
       high_stage_avg - no_outage_avg AS difference,
       CASE WHEN no_outage_avg <> 0 THEN (high_stage_avg - no_outage_avg) / no_outage_avg * 100.0 END AS pct_change
FROM (SELECT store_id,
             count(*) FILTER (WHERE stage >= 4) AS high_days,
             count(*) FILTER (WHERE stage = 0) AS no_outage_days,
             CAST(avg(revenue) FILTER (WHERE stage >= 4) AS DOUBLE) AS high_stage_avg,
             CAST(avg(revenue) FILTER (WHERE stage = 0) AS DOUBLE) AS no_outage_avg
      FROM (SELECT store_id, sale_date, sum(revenue) AS revenue, max(loadshed_stage) AS stage
            FROM fact_sales WHERE store_id IS NOT NULL GROUP BY store_id, sale_date)
      GROUP BY store_id)"""
)

PRODUCT_OUTAGE_SENSITIVITY_SQL = daily_sql(
    """SELECT product_id, high_days, no_outage_days, avg_units_high, avg_units_none,
       CASE WHEN avg_units_none <> 0 THEN avg_units_high / avg_units_none - 1.0 END AS lift
FROM (SELECT p.product_id, c.high_days, c.no_outage_days,
             CASE WHEN c.high_days > 0 THEN coalesce(sum(p.units) FILTER (WHERE d.loadshed_stage >= 4), 0)
                  / c.high_days END AS avg_units_high,
             CASE WHEN c.no_outage_days > 0 THEN coalesce(sum(p.units) FILTER (WHERE d.loadshed_stage = 0), 0)
                  / c.no_outage_days END AS avg_units_none
      FROM (SELECT product_id, sale_date, sum(quantity) AS units FROM fact_sales
            WHERE product_id IS NOT NULL GROUP BY product_id, sale_date) p
      JOIN daily d ON p.sale_date = d.sale_date
      CROSS JOIN (SELECT count(*) FILTER (WHERE loadshed_stage >= 4) AS high_days,
                         count(*) FILTER (WHERE loadshed_stage = 0) AS no_outage_days FROM daily) c
      GROUP BY p.product_id, c.high_days, c.no_outage_days)"""
)

STAGE_REVENUE_REGRESSION_SQL = daily_sql(
    """SELECT count(*) AS days,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r_squared
FROM (SELECT CAST(loadshed_stage AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y FROM daily)"""
)


def outage_hour_revenue_curve(fact: DataFrame) -> DataFrame:
    """Per store and scheduled outage hours of the day: trading days and mean
    daily revenue, to size the cost of each extra hour without power. A
    store's day takes the largest hours among its rows."""
    per_day = fact.where(F.col("store_id").isNotNull()).groupBy("store_id", "sale_date").agg(
        F.sum("revenue").alias("revenue"), F.max("loadshed_hours").alias("loadshed_hours")
    )
    return per_day.groupBy("store_id", "loadshed_hours").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        mean_as_double("revenue").alias("avg_daily_revenue"),
    )


DEFAULT_MIN_DAYS = 10


def store_resilience_rank(fact: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                          min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """Stores ranked by how little their mean daily revenue falls on heavy
    load-shedding days against days without load shedding (smallest fall
    first, ties to the lower store_id), among stores with at least min_days
    days on each side. The ranking runs over one row per store."""
    impact = store_outage_impact(fact, threshold).where(
        (F.col("high_days") >= min_days) & (F.col("no_outage_days") >= min_days) & F.col("pct_change").isNotNull()
    )
    ranked = impact.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("pct_change"), F.asc("store_id"))).cast("int")
    )
    return ranked.select("rank", "store_id", "high_days", "no_outage_days", "high_stage_avg", "no_outage_avg",
                         "pct_change")


OUTAGE_HOUR_REVENUE_CURVE_SQL = model_sql(
    """SELECT store_id, loadshed_hours, count(*) AS days, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM (SELECT store_id, sale_date, sum(revenue) AS revenue, max(loadshed_hours) AS loadshed_hours
      FROM fact_sales WHERE store_id IS NOT NULL GROUP BY store_id, sale_date)
GROUP BY store_id, loadshed_hours"""
)

STORE_RESILIENCE_RANK_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, store_id) AS INTEGER) AS rank,
       store_id, high_days, no_outage_days, high_stage_avg, no_outage_avg, pct_change
FROM ({STORE_OUTAGE_IMPACT_SQL})
WHERE high_days >= 10 AND no_outage_days >= 10 AND pct_change IS NOT NULL"""


def outage_recovery_profile(fact: DataFrame, stg_loadshedding: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                            horizon: int = 3, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per store, mean daily revenue on the 1st to horizon-th day after a
    heavy load-shedding streak ends, against the store's mean daily revenue
    on days without load shedding, to see whether lost sales come back.

    Streak ends are bounded by the calendar, so the (date, days_after) table
    is broadcast after a size check; the fact is first reduced to one row per
    store and day.
    """
    from gridmart.operators.calendar import outage_streaks

    ends = outage_streaks(stg_loadshedding, threshold).select("end_date")
    after = ends.select("end_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_after")).select(
        F.date_add("end_date", F.col("days_after")).alias("sale_date"), F.col("days_after").cast("int")
    )
    store_day = fact.where(F.col("store_id").isNotNull()).groupBy("store_id", "sale_date").agg(
        F.sum("revenue").alias("revenue")
    )
    per = store_day.join(broadcast_if_bounded(after, max_broadcast_rows), "sale_date").groupBy(
        "store_id", "days_after"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("days"), mean_as_double("revenue").alias("avg_daily_revenue"))
    base = store_outage_impact(fact, threshold).select("store_id", "no_outage_avg")
    out = per.join(base, "store_id", "left")
    pct = F.when(F.col("no_outage_avg") != 0,
                 (F.col("avg_daily_revenue") - F.col("no_outage_avg")) / F.col("no_outage_avg") * F.lit(100.0))
    return out.select("store_id", "days_after", "days", "avg_daily_revenue", "no_outage_avg",
                      pct.alias("pct_vs_no_outage"))


def _recovery_sql() -> str:
    from gridmart.operators.calendar import OUTAGE_STREAKS_SQL

    store_day = model_sql(
        "SELECT store_id, sale_date, sum(revenue) AS revenue FROM fact_sales WHERE store_id IS NOT NULL GROUP BY 1, 2"
    )
    mean = "CAST(sum(d.revenue) AS DOUBLE) / count(*)"
    return f"""SELECT d.store_id, CAST(k.k AS INTEGER) AS days_after, count(*) AS days, {mean} AS avg_daily_revenue,
       b.no_outage_avg,
       CASE WHEN b.no_outage_avg <> 0 THEN ({mean} - b.no_outage_avg) / b.no_outage_avg * 100.0 END AS pct_vs_no_outage
FROM ({OUTAGE_STREAKS_SQL}) s
CROSS JOIN (SELECT range AS k FROM range(1, 4)) k
JOIN ({store_day}) d ON d.sale_date = s.end_date + CAST(k.k AS INTEGER)
LEFT JOIN ({STORE_OUTAGE_IMPACT_SQL}) b ON b.store_id = d.store_id
GROUP BY d.store_id, k.k, b.no_outage_avg"""


OUTAGE_RECOVERY_PROFILE_SQL = _recovery_sql()


def weekend_outage_interaction(fact: DataFrame) -> DataFrame:
    """Per load-shedding severity and weekend flag: trading days and mean
    daily revenue, to see whether outages hurt weekend trade more."""
    per = fact.groupBy("loadshed_severity", "is_weekend").agg(
        F.count_distinct("sale_date").cast("bigint").alias("trading_days"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )
    return per.withColumn("avg_daily_revenue", F.try_divide(F.col("revenue").cast("double"), F.col("trading_days")))


WEEKEND_OUTAGE_INTERACTION_SQL = model_sql(
    """SELECT loadshed_severity, is_weekend, count(DISTINCT sale_date) AS trading_days,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT sale_date) AS avg_daily_revenue
FROM fact_sales GROUP BY loadshed_severity, is_weekend"""
)


def outage_lost_revenue(fact: DataFrame) -> DataFrame:
    """Per store and month, revenue on load-shedding days against the store's
    mean revenue on days without, weekends and weekdays apart. A month with a
    day that has nothing to compare with gets no expectation (NULL).

    The window runs over one row per store and day.
    """
    days = fact.where(F.col("store_id").isNotNull()).groupBy("store_id", "sale_year", "sale_month", "is_weekend", "sale_date").agg(
        F.sum("revenue").alias("revenue"), F.max("loadshed_stage").alias("stage")
    )
    alike = Window.partitionBy("store_id", "is_weekend")
    calm = F.when(F.col("stage") == 0, F.col("revenue"))
    days = days.withColumn("baseline", F.try_divide(F.sum(calm).over(alike).cast("double"), F.count(calm).over(alike)))
    months = days.where("stage > 0").groupBy("store_id", "sale_year", "sale_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("outage_days"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("actual_revenue"),
        F.when(F.count("baseline") == F.count(F.lit(1)), F.sum("baseline")).alias("expected_revenue"),
    )
    lost = F.col("expected_revenue") - F.col("actual_revenue").cast("double")
    return months.withColumn("lost_revenue", lost).withColumn(
        "lost_pct", F.try_divide(F.col("lost_revenue"), F.col("expected_revenue")) * 100
    )


OUTAGE_LOST_REVENUE_SQL = model_sql(
    """SELECT *, lost_revenue / nullif(expected_revenue, 0) * 100 AS lost_pct
FROM (SELECT store_id, sale_year, sale_month, count(*) AS outage_days, CAST(sum(revenue) AS DECIMAL(20,2)) AS actual_revenue,
             CASE WHEN count(baseline) = count(*) THEN sum(baseline) END AS expected_revenue,
             CASE WHEN count(baseline) = count(*) THEN sum(baseline) END - CAST(sum(revenue) AS DOUBLE) AS lost_revenue
      FROM (SELECT *, (SELECT CAST(sum(c.revenue) AS DOUBLE) / count(*) FROM days c
                       WHERE c.store_id = d.store_id AND c.is_weekend = d.is_weekend AND c.stage = 0) AS baseline
            FROM days d WHERE stage > 0)
      GROUP BY store_id, sale_year, sale_month)""",
    ["""days AS (
  SELECT store_id, sale_year, sale_month, is_weekend, sale_date, sum(revenue) AS revenue, max(loadshed_stage) AS stage
  FROM fact_sales WHERE store_id IS NOT NULL GROUP BY ALL
)"""],
)


def store_trading_gaps(stg_sales: DataFrame, stg_loadshedding: DataFrame) -> DataFrame:
    """Runs of days between a store's first and last sale on which it sold
    nothing, with the load shedding on those days, to tell closures from lost
    feeds. Sales are first reduced to one row per store and day."""
    days = stg_sales.where(F.col("store_id").isNotNull()).select("store_id", "sale_date").distinct()
    before = F.lag("sale_date").over(Window.partitionBy("store_id").orderBy("sale_date"))
    gaps = days.select("store_id", F.date_add(before, 1).alias("start_date"), F.date_sub("sale_date", 1).alias("end_date"))
    gaps = gaps.where("start_date <= end_date")
    stages = stg_loadshedding.groupBy(F.col("loadshed_date").alias("day")).agg(F.max("stage").alias("stage"))
    gap_days = gaps.withColumn("day", F.explode(F.sequence("start_date", "end_date"))).join(stages, "day", "left")
    return gap_days.groupBy("store_id", "start_date", "end_date").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if(F.col("stage") > 0).cast("int").alias("outage_days"),
        F.max(F.coalesce("stage", F.lit(0))).alias("peak_stage"),
    )


STORE_TRADING_GAPS_SQL = model_sql(
    """SELECT store_id, CAST(min(day) AS DATE) AS start_date, CAST(max(day) AS DATE) AS end_date, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE stage > 0) AS INTEGER) AS outage_days, max(stage) AS peak_stage
FROM (SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run,
             coalesce((SELECT max(stage) FROM stg_loadshedding WHERE loadshed_date = day), 0) AS stage
      FROM (SELECT store_id, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS day
            FROM stg_sales WHERE store_id IS NOT NULL GROUP BY store_id)
      WHERE (store_id, day) NOT IN (SELECT (store_id, sale_date) FROM stg_sales WHERE store_id IS NOT NULL))
GROUP BY store_id, run"""
)


def province_outage_exposure(fact: DataFrame, dim_stores: DataFrame,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per province, month and severity: trading days, their share of the
    month's, and mean daily revenue against the province's days without load
    shedding. Sales of unknown stores make up a province of their own (NULL).

    The fact is reduced to one row per store and day before provinces are
    looked up.
    """
    per_store = fact.groupBy("store_id", "sale_date", "sale_year", "sale_month").agg(
        F.sum("revenue").alias("revenue"), F.max("loadshed_stage").alias("stage")
    )
    days = with_lookup(per_store, dim_stores, "store_id", ["province"], max_broadcast_rows).groupBy(
        "province", "sale_date", "sale_year", "sale_month"
    ).agg(F.sum("revenue").alias("revenue"), F.max("stage").alias("stage"))
    calm, province = F.when(F.col("stage") == 0, F.col("revenue")), Window.partitionBy("province")
    days = days.withColumn("no_outage_avg", F.try_divide(F.sum(calm).over(province).cast("double"), F.count(calm).over(province)))
    rows = days.groupBy("province", "sale_year", "sale_month", severity_label("stage").alias("loadshed_severity")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        mean_as_double("revenue").alias("avg_daily_revenue"),
        F.max("no_outage_avg").alias("no_outage_avg"),
    )
    month = Window.partitionBy("province", "sale_year", "sale_month")
    gap = F.col("avg_daily_revenue") - F.col("no_outage_avg")
    return rows.select(
        "province", "sale_year", "sale_month", "loadshed_severity", "days", (F.col("days") / F.sum("days").over(month)).alias("share"),
        "avg_daily_revenue", "no_outage_avg", gap.alias("revenue_gap"), (F.try_divide(gap, "no_outage_avg") * 100).alias("gap_pct"),
    )


PROVINCE_OUTAGE_EXPOSURE_SQL = model_sql(
    """SELECT d.province, sale_year, sale_month, severity AS loadshed_severity, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY d.province, sale_year, sale_month) AS share,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_daily_revenue, c.calm AS no_outage_avg,
       CAST(sum(revenue) AS DOUBLE) / count(*) - c.calm AS revenue_gap,
       (CAST(sum(revenue) AS DOUBLE) / count(*) - c.calm) / nullif(c.calm, 0) * 100 AS gap_pct
FROM days d LEFT JOIN (SELECT province, CAST(sum(revenue) AS DOUBLE) / count(*) AS calm FROM days WHERE stage = 0 GROUP BY province) c
  ON c.province IS NOT DISTINCT FROM d.province
GROUP BY d.province, sale_year, sale_month, severity, c.calm""",
    ["provinces AS (SELECT store_id, min(province) AS province FROM dim_stores GROUP BY store_id)",
     """days AS (
  SELECT province, sale_date, sale_year, sale_month, sum(revenue) AS revenue, max(loadshed_stage) AS stage,
         CASE WHEN max(loadshed_stage) = 0 THEN 'None' WHEN max(loadshed_stage) <= 2 THEN 'Low'
              WHEN max(loadshed_stage) <= 4 THEN 'Medium' ELSE 'High' END AS severity
  FROM fact_sales LEFT JOIN provinces USING (store_id) GROUP BY province, sale_date, sale_year, sale_month
)"""],
)

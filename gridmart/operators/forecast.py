"""Forecast how many sales each store will have a day, from the outage plan.

A store's level is its mean number of transactions a day. Weekday, month and stage of the day raise
or lower it by factors that all stores share. Spark adds up the transactions of each combination of
weekday, month and stage, at most 588 numbers, and the factors are fitted to these sums, so the
model takes one pass over the sales however many there are.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.calendar import DEFAULT_END, DEFAULT_START

DEFAULT_CUTOFF = date(2025, 1, 1)
FACTORS = ("weekday", "month", "stage")
# Days' worth of ordinary trade added to each value of a factor, so that rare ones stay near 1.
PRIOR_DAYS = 10
ROUNDS = 200


def fit_factors(cells: list[tuple[int, int, int, int, float]]) -> list[dict[int, float]]:
    """One factor for each weekday, month and stage, from (weekday, month, stage, days, sales).

    The product of a cell's factors estimates its sales a day in multiples of the overall mean. Each
    factor in turn is set to what its cells sold against what the others expect, until they agree.
    """
    if not cells or not (total := sum(c[4] for c in cells)):
        return [{} for _ in FACTORS]
    keys = [np.unique([c[i] for c in cells], return_inverse=True) for i in range(len(FACTORS))]
    days = np.array([c[3] for c in cells], dtype=float)
    sold = np.array([c[4] for c in cells]) * days.sum() / total
    factors = [np.ones(len(values)) for values, _ in keys]
    for _ in range(ROUNDS):
        for i, (values, at) in enumerate(keys):
            others = days * np.prod([factors[j][keys[j][1]] for j in range(len(keys)) if j != i], axis=0)
            add_up = lambda x: np.bincount(at, x, len(values)) + PRIOR_DAYS
            factors[i] = add_up(sold) / add_up(others)
    return [dict(zip(values.tolist(), f.tolist())) for (values, _), f in zip(keys, factors)]


def forecast_store_transactions(stg_sales: DataFrame, schedule: DataFrame, cutoff: date = DEFAULT_CUTOFF,
                                start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """(store_id, date, planned_stage, predicted_transactions) of each date from cutoff to end.

    schedule has a row for each date with its stage, past and planned. Only sales before cutoff are
    learned from, and stores have a forecast if they had any. Sales before start count for neither
    level nor factors, and days without sales count as 0.
    """
    day = lambda d: [F.dayofweek(d).alias("weekday"), F.month(d).alias("month"), F.col("stage")]
    past = stg_sales.where((F.col("sale_date") < F.lit(cutoff)) & F.col("store_id").isNotNull())
    counted = F.when(F.col("sale_date") >= F.lit(start), F.col("sale_id"))
    daily = past.groupBy("store_id", "sale_date").agg(F.countDistinct(counted).alias("n"))
    n_days = max((cutoff - start).days, 1)
    levels = daily.groupBy("store_id").agg((F.sum("n") / n_days).alias("level"))

    days = schedule.select("date", "stage").where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(cutoff)))
    trade = daily.groupBy(F.col("sale_date").alias("date")).agg(F.sum("n").alias("n"))
    cells = days.join(trade, "date", "left").groupBy(*day("date")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)).cast("double"))
    factors = fit_factors([tuple(c) for c in cells.collect()])

    planned = schedule.where(F.col("date").between(F.lit(cutoff), F.lit(end))).select("date", "stage", *day("date")[:2])
    share = F.lit(1.0)
    for name, values in zip(FACTORS, factors):
        if values:
            known = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
            share = share * F.coalesce(F.try_element_at(known, F.col(name)), F.lit(1.0))
    plan = planned.select("date", F.col("stage").alias("planned_stage"), share.alias("share"))
    ahead = F.explode(F.sequence(F.lit(cutoff), F.lit(end))) if cutoff <= end else F.explode(F.array().cast("array<date>"))
    rows = levels.withColumn("date", ahead).join(plan, "date")
    return rows.select("store_id", "date", "planned_stage", (F.col("level") * F.col("share")).alias("predicted_transactions"))

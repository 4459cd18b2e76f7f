"""How sure the effect of heavy load shedding on a store is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gridmart.operators.outage import DEFAULT_THRESHOLD, revenue_gap, side_measures, store_days

REDRAWS = 4000
LEAST_DAYS = 30
BLOCK = 500  # redraws held in memory at once


def redrawn_means(values: np.ndarray, rng: np.random.Generator, redraws: int = REDRAWS) -> np.ndarray:
    """Means of as many values drawn from `values` with replacement, once for each redraw."""
    blocks = [values[rng.integers(0, len(values), (min(BLOCK, redraws - i), len(values)))].mean(axis=1) for i in range(0, redraws, BLOCK)]
    return np.concatenate(blocks)


def change_interval(high: np.ndarray, none: np.ndarray) -> tuple[float | None, float | None]:
    """The 2.5th and 97.5th percentiles of the % change between redrawn means of two sets of days;
    none if a side has fewer than 30 days. The values alone decide the result, in any order."""
    if min(len(high), len(none)) < LEAST_DAYS:
        return None, None
    rng = np.random.default_rng(len(high))
    base = redrawn_means(np.sort(none), rng)
    with np.errstate(divide="ignore", invalid="ignore"):
        change = (redrawn_means(np.sort(high), rng) - base) / base * 100
    change = change[base != 0]
    return tuple(np.percentile(change, [2.5, 97.5]).tolist()) if len(change) else (None, None)


@F.pandas_udf(StructType().add("pct_low", DoubleType()).add("pct_high", DoubleType()))
def _intervals(high: pd.Series, none: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([change_interval(np.asarray(h), np.asarray(n)) for h, n in zip(high, none)], columns=["pct_low", "pct_high"], dtype=float)


def store_outage_confidence(fact: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per store, the % change of mean daily revenue on heavy days against days without load
    shedding, with a 95 % interval from drawing each side's days again many times.

    Sales are reduced to one row per store and day first. A store's days, of which there are no more
    than the calendar has, then go to one row, so no store's interval depends on another store.
    """
    s, revenue = F.col("stage"), F.col("revenue").cast("double")
    sides = store_days(fact).groupBy("store_id").agg(
        *side_measures(threshold),
        F.collect_list(F.when(s >= threshold, revenue)).alias("high"), F.collect_list(F.when(s == 0, revenue)).alias("none"),
    )
    found = sides.select("store_id", "high_days", "no_outage_days", revenue_gap("high_stage_avg", "no_outage_avg")[1], _intervals("high", "none").alias("ends"))
    known = F.col("pct_change").isNotNull()
    return found.select("store_id", "high_days", "no_outage_days", "pct_change",
                        *(F.when(known & ~F.isnan(f"ends.{e}"), F.col(f"ends.{e}")).alias(e) for e in ("pct_low", "pct_high")))

"""Checks that continue from run to run against checks of all rows at once."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from gridmart.plans import arrivals
from gridmart.plans.arrivals import LandedSalesChecks
from gridmart.sources.warehouse import Warehouse

COLUMNS = "sale_id string, date date, store_id string, product_id string, source_file string, received_at timestamp"


def made_up_sales(days: int = 6, per_day: int = 25):
    """Rows by delivery, with ids repeated within and across days, and nulls."""
    rng = random.Random(2)
    start = datetime(2024, 1, 1, 12)
    pick = lambda n: rng.choice([None, *(str(i) for i in range(n))])
    return [[(pick(80), rng.choice([None, start.date()]), pick(3), pick(3), f"day{d}.csv", start + timedelta(d)) for _ in range(per_day)]
            for d in range(days)]


def by_brute_force(deliveries):
    found, before = {}, Counter()
    for d in range(len(deliveries)):
        rows = [r for part in deliveries[: d + 1] for r in part]
        failures = {(c, "not_null"): sum(r[i] is None for r in rows) for i, c in enumerate(("sale_id", "date", "store_id", "product_id"))}
        failures["sale_id", "unique"] = sum(n > 1 for k, n in Counter(r[0] for r in rows).items() if k is not None)
        found |= {(rows[-1][5].date(), *k): (len(rows), n, n - before[k]) for k, n in failures.items()}
        before = Counter(failures)
    return found


def reported(checks):
    rows = checks.report().collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4, 5]], [[0, 1], [2], [3, 4, 5]], [[3, 5], [0, 4], [1, 2]]])
def test_batches_of_any_size_and_order_give_the_same_report(spark, tmp_path, batches):
    sales = made_up_sales()
    checks = LandedSalesChecks(Warehouse(spark, str(tmp_path)))
    for days in batches:
        assert checks.update(spark.createDataFrame([r for d in days for r in sales[d]], COLUMNS))
    assert reported(checks) == by_brute_force(sales)


def test_known_deliveries_and_stopped_runs_count_once(spark, tmp_path, monkeypatch):
    sales = made_up_sales()
    frame = lambda days: spark.createDataFrame([r for part in days for r in part], COLUMNS)
    checks = LandedSalesChecks(Warehouse(spark, str(tmp_path)))
    checks.update(frame(sales[:3]))
    assert not checks.update(frame(sales[:3]))
    write = LandedSalesChecks._write

    def stop_before_the_end(self, df, part, batch):
        if part == "deliveries":
            raise RuntimeError("stopped")
        write(self, df, part, batch)

    with monkeypatch.context() as patch:
        patch.setattr(LandedSalesChecks, "_write", stop_before_the_end)
        with pytest.raises(RuntimeError):
            checks.update(frame(sales[:5]))
    assert reported(checks) == by_brute_force(sales[:3])
    later = checks.not_before_last_arrival(frame(sales))
    assert later.count() == 25 * 4
    checks.update(later)
    assert reported(checks) == by_brute_force(sales)


def test_more_rows_get_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "ROWS_PER_TASK", 10)
    sales = made_up_sales()
    checks = LandedSalesChecks(Warehouse(spark, str(tmp_path)))
    for days in (sales[:4], sales[4:]):
        checks.update(spark.createDataFrame([r for part in days for r in part], COLUMNS))
    assert len(spark.read.parquet(checks._batch_path("ids", 0)).inputFiles()) > 5
    assert reported(checks) == by_brute_force(sales)

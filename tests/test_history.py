"""Past prices and costs against a search through all sales."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from gridmart.operators.history import price_sales_by_day, product_price_history, recover_missing_costs

COLUMNS = ("sale_id string, sale_date date, store_id string, product_id string, quantity int, unit_price decimal(10,2), "
           "unit_cost decimal(10,2), revenue decimal(10,2), cogs decimal(10,2), gross_profit decimal(10,2)")


@pytest.fixture(scope="module")
def sales():
    """Made-up sales with ties between prices, days without any price and missing costs."""
    rng = random.Random(4)
    money = lambda *values: rng.choice([None if v is None else Decimal(v) for v in values])
    rows = []
    for i in range(400):
        day = date(2024, 1, 1) + timedelta(rng.randrange(60))
        cogs = money(None, None, 12)
        rows.append((str(i), day, "S1", rng.choice([None, "A", "B", "C"]), rng.randint(1, 3), money(None, 10, 11),
                     money(None, None, None, 6, 7), Decimal(30), cogs, None if cogs is None else 30 - cogs))
    return rows


def price_on(sales, product, day):
    offers = Counter(r[5] for r in sales if product and r[3] == product and r[1] == day and r[5] is not None)
    return max(offers, key=lambda p: (offers[p], p)) if offers else None


def test_each_line_gets_the_price_of_its_day(spark, sales):
    stg = spark.createDataFrame(sales, COLUMNS)
    history = product_price_history(stg)
    found = {r["sale_id"]: r["valid_price"] for r in price_sales_by_day(stg, history).collect()}
    assert found == {r[0]: price_on(sales, r[3], r[1]) for r in sales}
    periods = history.orderBy("product_id", "valid_from").collect()
    assert sum(r["sales_rows"] for r in periods) == sum(r[3] is not None for r in sales)
    for a, b in zip(periods, periods[1:]):
        if a["product_id"] == b["product_id"]:
            assert a["valid_to"] == b["valid_from"] - timedelta(1) and a["price"] != b["price"]
        else:
            assert a["valid_to"] is None and b["change_pct"] is None
    assert product_price_history(stg.limit(0)).collect() == []


def test_missing_costs_come_from_the_latest_day_before(spark, sales):
    found = {r["sale_id"]: (r["unit_cost"], r["cogs"], r["gross_profit"], r["cost_source"])
             for r in recover_missing_costs(spark.createDataFrame(sales, COLUMNS)).collect()}
    for sale, day, _, product, quantity, _, cost, revenue, cogs, profit in sales:
        past = [(r[1], r[6]) for r in sales if product and r[3] == product and r[1] <= day and r[6] is not None]
        if cogs is not None:
            expected = (cost, cogs, profit, "own")
        else:
            source = "line" if cost is not None else "past" if past else "none"
            cost = cost if cost is not None else max(past)[1] if past else None
            expected = (cost, None if cost is None else quantity * cost, None if cost is None else revenue - quantity * cost, source)
        assert found[sale] == expected

"""Repair of rejected sales. All rows are made up for the test, faults included."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from gridmart.operators.repairs import repair_rejected_sales
from gridmart.schemas import RAW_SALES

NAN = float("nan")
#        id    date            quantity price revenue
ROWS = [("A", "2024-01-05", 2.0, 10.0, 20.0),  # never rejected
        ("B", " 05/02/2024 ", 2.0, 10.0, 20.0),
        ("C", "31/12/2024", 3.0, 1.5, NAN),
        ("D", "2024-01-05", 3.0, 2.25, None),
        ("E", "30/02/2024", 1.0, 10.0, 10.0),
        ("F", "2024-01-05", 1.0, 10.0, 0.0),
        ("G", "2024-01-05", 0.0, 10.0, None),
        ("G", "5/2/2024", 1.0, 10.0, 10.0)]


def test_only_what_the_row_itself_tells_is_repaired(spark):
    made = [dict(sale_id=i, date=d, store_id="s1", product_id="p1", quantity=q, unit_price=p, unit_cost=1.0, revenue=r, cogs=1.0)
            for i, d, q, p, r in ROWS]
    raw = spark.createDataFrame([tuple(row.get(f.name) for f in RAW_SALES) for row in made], RAW_SALES)
    repaired, left = repair_rejected_sales(raw, datetime(2024, 1, 1))
    found = {r["sale_id"]: (r["sale_date"], r["revenue"], r["gross_profit"], r["reason"]) for r in repaired.collect()}
    assert found == {
        "B": (date(2024, 2, 5), Decimal("20.00"), Decimal("19.00"), "bad_date"),
        "C": (date(2024, 12, 31), Decimal("4.50"), Decimal("3.50"), "bad_revenue"),
        "D": (date(2024, 1, 5), Decimal("6.75"), Decimal("5.75"), "bad_revenue"),
    }
    assert left.columns == [*raw.columns, "reason"]
    assert sorted((r["sale_id"], r["date"]) for r in left.collect()) == sorted((i, d) for i, d, *_ in ROWS[4:])

"""Current sale versions against a brute-force Python rule on random deliveries.

The deliveries are made up for the test: a handful of sale ids, arrival
times and values, with NULLs, exact repeats and conflicting rows in one
delivery.
"""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridmart.operators.deliveries import CURRENT_COLUMNS, VALUE_COLUMNS, upsert_sales_versions
from gridmart.plans.incremental import CurrentSalesTable
from gridmart.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows

SCHEMA = (
    "sale_id string, date date, store_id string, product_id string, quantity double, unit_price double, "
    "unit_cost double, revenue double, cogs double, source_file string, received_at timestamp"
)
BASE = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

row = st.tuples(
    st.sampled_from(["TXN01", "TXN02", "TXN03", None]),
    st.integers(0, 3),                      # arrival slot
    st.sampled_from(["S00001", "S00002", None]),
    st.sampled_from([1.0, 2.0, None]),
    st.sampled_from(["feed00/a.csv", "feed01/b.csv"]),
)


def _to_rows(spec):
    out = []
    for sale_id, slot, store, qty, src in spec:
        out.append((sale_id, datetime.date(2023, 12, 31), store, "P00001", qty, 10.0, 6.0,
                    None if qty is None else qty * 10.0, None, src, BASE + datetime.timedelta(hours=slot)))
    return out


def _brute_force(rows):
    by_id = {}
    for r in rows:
        if r[0] is not None:
            by_id.setdefault(r[0], []).append(r)
    result = []
    for sale_id, rs in by_id.items():
        latest = max(r[10] for r in rs)
        values = {r[1:10] for r in rs if r[10] == latest}
        if len(values) == 1:
            result.append((sale_id, *values.pop(), latest))
    return result


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=st.lists(row, min_size=1, max_size=12))
def test_current_versions_follow_the_rule(spark, spec):
    rows = _to_rows(spec)
    got = upsert_sales_versions(spark.createDataFrame(rows, SCHEMA)).select(*CURRENT_COLUMNS).collect()
    assert_same_rows(got, _brute_force(rows), "current versions")


def test_merge_order_and_repeats_do_not_matter(spark, tmp_path):
    rows = _to_rows([("TXN01", 0, "S00001", 1.0, "feed00/a.csv"), ("TXN01", 2, "S00002", 2.0, "feed01/b.csv"),
                     ("TXN02", 1, None, 1.0, "feed00/a.csv"), ("TXN02", 1, None, 1.0, "feed00/a.csv"),
                     ("TXN03", 3, "S00001", 1.0, "feed00/a.csv"), ("TXN03", 3, "S00001", 2.0, "feed00/a.csv")])
    table = CurrentSalesTable(Warehouse(spark, str(tmp_path)))
    for part in (rows[4:], rows[2:4], rows[:2], rows[2:4]):
        table.merge(spark.createDataFrame(part, SCHEMA))
    expected = _brute_force(rows)
    assert sorted(r[0] for r in expected) == ["TXN01", "TXN02"]
    assert_same_rows(table.current().select(*CURRENT_COLUMNS).collect(), expected, "merged")
    assert len(VALUE_COLUMNS) == 9

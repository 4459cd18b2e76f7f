"""Data checks on landed sales that continue where the last run ended.

Null values add up from delivery to delivery. Repeated ids don't: a new row may
repeat a sale that arrived years ago. An id fails from the day on which its
second row arrives, so it is enough to know how many rows of each id arrived on
which day. Each batch stores

* ``ids/batch=N``: rows and null values per id and arrival date of the batch,
* ``changes/batch=N``: what the batch adds to the counts of each day, and
* ``deliveries/batch=N``: the deliveries it held, written last. A batch without
  them was stopped; nothing of it is read and the next run writes it anew.

Batches may come in any order: rows that arrived before others already counted
move the failure of their id to the earlier day. One run at a time may write.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.dates import utc_date
from gridmart.operators.ingest import LANDED_SALES_CTE
from gridmart.operators.sqlbase import with_ctes
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from gridmart.sources.warehouse import Warehouse

DELIVERY_KEY = ("source_file", "received_at")
NOT_NULL = ("sale_id", "date", "store_id", "product_id")
# Nearly every row has an id of its own, and a task holds all of its ids in memory.
ROWS_PER_TASK = 500_000
COUNTS = ("rows", *(f"null_{c}" for c in NOT_NULL), "repeated")


class LandedSalesChecks:
    """Not-null and uniqueness checks of landed sales, by day of arrival."""

    def __init__(self, warehouse: Warehouse, folder: str = "landed_sales_checks", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.wh = warehouse
        self.folder = folder
        self.max_broadcast_rows = max_broadcast_rows

    def _last_batch(self) -> int:
        """The last finished batch, -1 before the first."""
        name = f"{self.folder}/deliveries"
        last = self.wh.read(name).agg(F.max("batch")).first()[0] if self.wh.exists(name) else None
        return -1 if last is None else int(last)

    def _finished(self, part: str, last: int) -> DataFrame:
        return self.wh.read(f"{self.folder}/{part}").where(F.col("batch") <= last).drop("batch")

    def not_before_last_arrival(self, landed: DataFrame) -> DataFrame:
        """The landed rows that arrived no earlier than the last checked delivery. Parquet skips
        older files and row groups by this filter, which suits feeds that only grow at the end."""
        last = self._last_batch()
        if last < 0:
            return landed
        newest = self._finished("deliveries", last).agg(F.max(F.unix_micros("received_at"))).first()[0]
        return landed.where(F.col("received_at") >= F.timestamp_micros(F.lit(newest)))

    def update(self, landed: DataFrame) -> bool:
        """Add the deliveries among the landed rows that were not checked yet; False if there are none.
        A delivery (file and time of arrival) must be complete."""
        last = self._last_batch()
        new = landed
        if last >= 0:
            known = broadcast_if_bounded(self._finished("deliveries", last), self.max_broadcast_rows)
            new = landed.join(known, list(DELIVERY_KEY), "left_anti")
        rows = new.count()
        if not rows:
            return False
        tasks = ceil(rows / ROWS_PER_TASK)
        by_day = new.select("sale_id", utc_date("received_at").alias("arrival_date"), *(c for c in NOT_NULL if c != "sale_id"))
        by_id = by_day.repartition(tasks, "sale_id", "arrival_date").groupBy("sale_id", "arrival_date").agg(
            F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NOT_NULL if c != "sale_id"))
        self._write(by_id.withColumn("null_sale_id", F.when(F.col("sale_id").isNull(), F.col("rows")).otherwise(0)), "ids", last + 1)
        batch = self.wh.spark.read.parquet(self._batch_path("ids", last + 1))
        earlier = self._finished("ids", last) if last >= 0 else batch.limit(0)
        added = batch.withColumn("repeated", F.lit(0)).unionByName(self._repeated_ids(batch, earlier, tasks), allowMissingColumns=True)
        self._write(added.groupBy("arrival_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS)), "changes", last + 1)
        self._write(new.select(*DELIVERY_KEY).distinct().coalesce(1), "deliveries", last + 1)
        return True

    def _repeated_ids(self, batch: DataFrame, earlier: DataFrame, tasks: int) -> DataFrame:
        """By day, how many more (or fewer) ids fail from that day on, now that the batch is there."""
        ids = batch.where("sale_id IS NOT NULL").select("sale_id", "arrival_date", "rows", F.lit(0).alias("old"))
        touched = broadcast_if_bounded(ids.select("sale_id").repartition(tasks, "sale_id").distinct(), self.max_broadcast_rows)
        known = earlier.join(touched, "sale_id", "left_semi").select("sale_id", "arrival_date", "rows", F.col("rows").alias("old"))
        so_far = Window.partitionBy("sale_id").orderBy("arrival_date")
        fails = lambda rows: F.min(F.when(F.col(rows) >= 2, F.col("arrival_date")))
        counted = ids.unionByName(known).repartition(tasks, "sale_id").select("sale_id", "arrival_date", F.sum("rows").over(so_far).alias("now"), F.sum("old").over(so_far).alias("before"))
        moved = counted.groupBy("sale_id").agg(fails("now").alias("now"), fails("before").alias("before"))
        days = F.array(*(F.struct(F.col(day).alias("arrival_date"), F.lit(n).alias("repeated")) for day, n in (("now", 1), ("before", -1))))
        return moved.where(~F.col("now").eqNullSafe(F.col("before"))).select(F.inline(days)).where("arrival_date IS NOT NULL")

    def _batch_path(self, part: str, batch: int) -> str:
        return self.wh.path(f"{self.folder}/{part}/batch={batch}")

    def _write(self, df: DataFrame, part: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(self._batch_path(part, batch))

    def report(self) -> DataFrame:
        """Per arrival date and check: rows landed and failures among them up to that day, and how
        many of the failures are new. Reads one row per batch and day."""
        days = self._finished("changes", self._last_batch()).groupBy("arrival_date").agg(*(F.sum(c).alias(c) for c in COUNTS))
        so_far = Window.orderBy("arrival_date")
        checks = [(c, "not_null", f"null_{c}") for c in NOT_NULL] + [("sale_id", "unique", "repeated")]
        rows = F.array(*(
            F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), F.col("landed").alias("rows_landed"),
                     F.col(f"all_{count}").alias("failures"), F.col(count).alias("new_failures"))
            for column, check, count in checks))
        totals = days.select("*", F.sum("rows").over(so_far).alias("landed"), *(F.sum(c).over(so_far).alias(f"all_{c}") for c in COUNTS[1:]))
        return totals.select("arrival_date", F.inline(rows))


LANDED_SALES_CHECKS_SQL = with_ctes(
    [LANDED_SALES_CTE,
     """arrived AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, row_number() OVER (PARTITION BY sale_id ORDER BY received_at) AS nth
  FROM landed_sales
)""",
     """days AS (
  SELECT arrival_date, count(*) AS n, unnest([
    {'c': 'sale_id', 'k': 'not_null', 'f': count(*) - count(sale_id)}, {'c': 'date', 'k': 'not_null', 'f': count(*) - count(date)},
    {'c': 'store_id', 'k': 'not_null', 'f': count(*) - count(store_id)}, {'c': 'product_id', 'k': 'not_null', 'f': count(*) - count(product_id)},
    {'c': 'sale_id', 'k': 'unique', 'f': count(*) FILTER (WHERE nth = 2 AND sale_id IS NOT NULL)}]) AS x
  FROM arrived GROUP BY arrival_date
)"""],
    """SELECT arrival_date, x.c AS column_name, x.k AS check_name, CAST(sum(n) OVER d AS BIGINT) AS rows_landed,
       CAST(sum(x.f) OVER d AS BIGINT) AS failures, x.f AS new_failures
FROM days WINDOW d AS (PARTITION BY x.c, x.k ORDER BY arrival_date)""",
)

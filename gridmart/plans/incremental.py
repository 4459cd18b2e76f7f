"""Incremental upkeep of stored tables as sales deliveries arrive.

CurrentSalesTable keeps current sale versions: every delivery adds its own
version state (see gridmart.operators.deliveries) and reads merge them by
sale_id, so merges are idempotent, order-free and cost O(delivery).

IncrementalAggregate keeps a grouped aggregate whose groups lie within one
month (the monthly mart, store-day revenue) equal to a full rebuild while
touching only what changed:

* staged sales of each batch go to their own folder ``staged/batch=N``,
  partitioned by sale month, written with overwrite so a retried batch
  replaces itself rather than adding twice;
* the deliveries of each batch are logged in ``deliveries/batch=N``; rows of
  logged deliveries are skipped, so re-sending work never double counts;
* after a batch only the groups that gained rows are recomputed, from every
  staged row of their months (partition pruning reads just those months),
  and only the month partitions holding them are rewritten. Groups as small
  as a store's day are recomputed by whole months, since telling the touched
  ones apart takes longer than adding them all up again;
* the staged calendar is snapshotted; dates whose calendar rows changed mark
  their whole months for recomputation.

Every write that replaces data it also reads is cut from its lineage with a
reliable checkpoint first.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridmart.operators import marts, reports
from gridmart.operators.deliveries import CURRENT_COLUMNS, STATE_COLUMNS, current_versions, merge_version_states, version_state
from gridmart.operators.staging import stage_sales_rows
from gridmart.plans.refresh import MONTHS_AT_ONCE, open_files
from gridmart.schemas import MART_MONTHLY_COLUMNS
from gridmart.sources.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from gridmart.sources.warehouse import Warehouse, ensure_checkpoint_dir

DELIVERY_KEY = ("source_file", "received_at")
MONTH_PARTITION = "sale_ym"


def _month_key(date_col: str = "sale_date") -> Column:
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


class CurrentSalesTable:
    """Stored current versions of sales, merged delivery by delivery.

    Each merge writes only the version state of its own batch, to
    ``<name>/batches/batch=N`` (replaced if batch N is retried), so a merge
    costs O(batch) however large the history grows. Reading merges the newest
    compacted base (``<name>/bases/through=N``, covering batches up to N) with
    the later batch states in one grouped max/min, which Spark pre-combines
    map-side. Because the merge is order-free and idempotent, a retried, late
    or duplicated batch never changes the result. compact() writes a new base
    and never removes older folders, so a reader is never left without data.

    Few ids repeat within a batch, so a stream stores its batches as they come,
    in ``<name>/arrived/batch=N`` (see add). Their rows are grouped by id once,
    when the table is read or compacted, and not for every batch as well.
    """

    def __init__(self, warehouse: Warehouse, name: str = "current_sales_state"):
        self.warehouse = warehouse
        self.name = name

    def _batches(self) -> str:
        return f"{self.name}/batches"

    def _arrived(self) -> str:
        return f"{self.name}/arrived"

    def _bases(self) -> str:
        return f"{self.name}/bases"

    def _last_batch(self) -> int | None:
        stored = [self.warehouse.read(t) for t in (self._batches(), self._arrived()) if self.warehouse.exists(t)]
        found = [df.agg(F.max("batch")).first()[0] for df in stored]
        return max((int(last) for last in found if last is not None), default=None)

    def next_batch_id(self) -> int:
        last = self._last_batch()
        return 0 if last is None else last + 1

    def merge(self, landed_rows: DataFrame, batch_id: int | None = None) -> int:
        """Merge landed sales rows as batch batch_id (default: the next id):
        new ids are inserted, later deliveries replace earlier versions and
        older deliveries change nothing. Returns the batch id used."""
        if batch_id is None:
            batch_id = self.next_batch_id()
        state = version_state(landed_rows)
        state.write.mode("overwrite").parquet(self.warehouse.path(f"{self._batches()}/batch={batch_id}"))
        return batch_id

    def add(self, landed_rows: DataFrame, batch_id: int) -> None:
        """Merge landed sales rows as batch batch_id with the same result as merge, leaving
        the grouping by sale_id to the next read or compaction."""
        rows = landed_rows.where(F.col("sale_id").isNotNull()).select(*CURRENT_COLUMNS)
        rows.write.mode("overwrite").parquet(self.warehouse.path(f"{self._arrived()}/batch={batch_id}"))

    def _latest_base(self) -> int | None:
        if not self.warehouse.exists(self._bases()):
            return None
        through = self.warehouse.read(self._bases()).agg(F.max("through")).first()[0]
        return None if through is None else int(through)

    def state(self) -> DataFrame:
        """The merged version state: newest base plus later batches. Every merged batch and base
        holds one row per id, so a table of only one of them is read as it is stored."""
        base_through = self._latest_base()
        parts = []
        stored = int(base_through is not None)
        if self.warehouse.exists(self._batches()):
            batches = self.warehouse.read(self._batches())
            if base_through is not None:
                batches = batches.where(F.col("batch") > base_through)
            stored += batches.select("batch").distinct().count()
            parts.append(batches.drop("batch"))
        if base_through is not None:
            base = self.warehouse.read(self._bases()).where(F.col("through") == base_through)
            parts.append(base.drop("through"))
        if self.warehouse.exists(self._arrived()):
            arrived = self.warehouse.read(self._arrived())
            if base_through is not None:
                arrived = arrived.where(F.col("batch") > base_through)
            parts.append(version_state(arrived))
            stored += 1
        if stored == 1:
            return parts[-1].select(*STATE_COLUMNS)
        return merge_version_states(*parts)

    def compact(self) -> int | None:
        """Fold every stored batch into a new base; returns the last batch it covers."""
        last = self._last_batch()
        if last is None or last == self._latest_base():
            return last
        merged = self.state()
        merged.write.mode("overwrite").parquet(self.warehouse.path(f"{self._bases()}/through={last}"))
        return last

    def current(self) -> DataFrame:
        return current_versions(self.state())


@dataclass(frozen=True)
class GroupedAggregate:
    """A table of per-group measures over fact rows, groups within a month."""

    name: str
    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    order: tuple[str, ...]
    # The group keys as expressions over staged sales rows (the calendar join
    # never changes them), so touched groups are found without the join.
    staged_keys: Callable[[], list[Column]] = lambda: []
    date_column: str | None = None  # set when the month comes from a date key
    whole_months: bool = False  # set when groups are nearly as many as sales


MONTHLY_MART = GroupedAggregate(
    name="mart_monthly_revenue",
    keys=("sale_year", "sale_month", "store_id"),
    aggregate=marts.monthly_groups,
    columns=MART_MONTHLY_COLUMNS,
    order=("sale_year", "sale_month", "store_id"),
    staged_keys=lambda: [F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"),
                         F.col("store_id")],
)

STORE_DAILY_REVENUE = GroupedAggregate(
    name="store_daily_revenue",
    keys=("store_id", "sale_date"),
    aggregate=reports.store_daily_revenue,
    columns=("store_id", "sale_date", "revenue", "units", "transactions", "loadshed_stage"),
    order=("store_id", "sale_date"),
    staged_keys=lambda: [F.col("store_id"), F.col("sale_date")],
    date_column="sale_date",
    whole_months=True,
)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class IncrementalAggregate:
    """Keeps one GroupedAggregate current under a warehouse folder."""

    def __init__(self, warehouse: Warehouse, spec: GroupedAggregate, folder: str | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.wh = warehouse
        self.spec = spec
        self.folder = folder or f"incremental_{spec.name}"
        self.max_broadcast_rows = max_broadcast_rows

    def _p(self, part: str) -> str:
        return f"{self.folder}/{part}"

    @property
    def spark(self):
        return self.wh.spark

    def next_batch_id(self) -> int:
        if not self.wh.exists(self._p("deliveries")):
            return 0
        last = self.wh.read(self._p("deliveries")).agg(F.max("batch")).first()[0]
        return 0 if last is None else int(last) + 1

    def processed_deliveries(self, but_batch: int | None = None) -> DataFrame | None:
        """Deliveries applied so far, leaving out those logged by but_batch."""
        if not self.wh.exists(self._p("deliveries")):
            return None
        logged = self.wh.read(self._p("deliveries")).where(~F.col("batch").eqNullSafe(F.lit(but_batch)))
        return logged.select(*DELIVERY_KEY).distinct()

    def _month_of(self, df: DataFrame) -> Column:
        if self.spec.date_column:
            return _month_key(self.spec.date_column)
        return (F.col("sale_year") * 100 + F.col("sale_month")).cast("int")

    def _changed_calendar_months(self, calendar: DataFrame) -> list[int]:
        """Months holding dates whose staged calendar rows differ from the
        snapshot of the last refresh that ended. Without a snapshot these are
        all months once there is a table, since it may rest on any calendar."""
        snap = self._p("calendar")
        changed = calendar
        if self.wh.exists(snap):
            old = self.wh.read(snap).select(*calendar.columns)
            changed = old.exceptAll(calendar).unionByName(calendar.exceptAll(old))
        elif not self.wh.exists(self._p("table")):
            return []
        # One value per changed month: bounded by the calendar, not by sales.
        return [r[0] for r in changed.select(_month_key("loadshed_date")).distinct().collect() if r[0] is not None]

    def refresh(self, landed_rows: DataFrame, calendar: DataFrame, batch_id: int | None = None,
                skip_known: bool = True) -> int:
        """Apply one batch of landed sales rows against the staged calendar.

        Returns the number of month partitions rewritten. batch_id defaults to the next
        unused id; a streaming caller passes its epoch id so a retried epoch
        rewrites exactly its own batch.

        Deliveries applied by earlier batches are skipped, so a re-sent one
        counts once. A stream passes skip_known=False: its checkpoint already
        gives it every file once, and a delivery may come in several files.
        """
        if batch_id is None:
            batch_id = self.next_batch_id()
        seen = self.processed_deliveries(but_batch=batch_id) if skip_known else None
        new_rows = landed_rows
        if seen is not None:
            new_rows = landed_rows.join(broadcast_if_bounded(seen, self.max_broadcast_rows), list(DELIVERY_KEY), "left_anti")
        staged = stage_sales_rows(new_rows).withColumn(MONTH_PARTITION, _month_key("sale_date"))
        staged_path = self.wh.path(self._p(f"staged/batch={batch_id}"))
        written = Observation(f"{self.folder}_batch_{batch_id}")
        # A delivery has sales of few months. A stream runs its batches in a session of their own.
        with open_files(staged.sparkSession, MONTHS_AT_ONCE):
            staged.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(
                MONTH_PARTITION
            ).parquet(staged_path)

        cal_months = self._changed_calendar_months(calendar)
        months = set(cal_months)
        touched = None
        if written.get["rows"]:
            batch_staged = self.spark.read.parquet(staged_path)
            # One row per touched month: bounded by the calendar, not by sales.
            months |= {r[0] for r in batch_staged.select(MONTH_PARTITION).distinct().collect()}
            touched = batch_staged.select(*self.spec.staged_keys()).distinct()
            touched = touched.withColumn(MONTH_PARTITION, self._month_of(touched))
        if months:
            self._recompute(sorted(months), touched, cal_months, calendar)

        deliveries = new_rows.select(*DELIVERY_KEY).distinct()
        deliveries.write.mode("overwrite").parquet(self.wh.path(self._p(f"deliveries/batch={batch_id}")))
        # Last, so that a change is found again if the refresh stops before.
        if cal_months or not self.wh.exists(self._p("calendar")):
            ensure_checkpoint_dir(self.spark)
            self.wh.replace(calendar.checkpoint(eager=True), self._p("calendar"))
        return len(months)

    def _recompute(self, months: list[int], touched: DataFrame | None, cal_months: list[int],
                   calendar: DataFrame) -> None:
        """Recompute the groups that gained rows (and every group of months
        whose calendar changed) and rewrite only their month partitions."""
        all_staged = (
            self.spark.read.parquet(self.wh.path(self._p("staged")))
            .where(F.col(MONTH_PARTITION).isin(months))
            .drop("batch", MONTH_PARTITION)
        )
        fact = marts.fact_sales(all_staged, calendar, self.max_broadcast_rows)
        if self.spec.whole_months:
            self._replace_months(self._by_month(self.spec.aggregate(fact)))
            return
        fact = fact.withColumn(MONTH_PARTITION, self._month_of(fact))
        key_cols = self.spec.keys + (MONTH_PARTITION,)
        keys = fact.where(F.col(MONTH_PARTITION).isin(cal_months) if cal_months else F.lit(False)).select(*key_cols)
        if touched is not None:
            keys = keys.unionByName(touched.select(*key_cols))
        keys = broadcast_if_bounded(keys.distinct(), self.max_broadcast_rows)
        to_do = fact.join(keys, _null_safe_on(fact, keys, key_cols), "left_semi")
        fresh = self._by_month(self.spec.aggregate(to_do.drop(MONTH_PARTITION)))
        table = self._p("table")
        if self.wh.exists(table):
            old = self.wh.read(table).where(F.col(MONTH_PARTITION).isin(months))
            kept = old.join(keys, _null_safe_on(old, keys, key_cols), "left_anti")
            ensure_checkpoint_dir(self.spark)
            rows = kept.select(*self.spec.columns, MONTH_PARTITION).unionByName(fresh).checkpoint(eager=True)
        else:
            rows = fresh
        self._replace_months(rows)

    def _by_month(self, groups: DataFrame) -> DataFrame:
        return groups.withColumn(MONTH_PARTITION, self._month_of(groups)).select(*self.spec.columns, MONTH_PARTITION)

    def _replace_months(self, rows: DataFrame) -> None:
        self.wh.replace_partitions(rows, self._p("table"), (MONTH_PARTITION,))

    def table(self) -> DataFrame:
        """The maintained table in its column order and sort order."""
        t = self.wh.read(self._p("table")).select(*self.spec.columns)
        return t.orderBy(*[F.asc_nulls_last(c) for c in self.spec.order])

"""Sale versions across deliveries: current sales, duplicates and lateness.

Current versions are kept as a mergeable state with one row per sale_id:

* ``newest``: the largest (delivery time, values...) struct of the id, and
* ``oldest_of_newest``: the smallest (-delivery time, values...) struct.

Both pick rows of the latest delivery time. The id has a current row when
the two value parts are equal (NULLs equal), i.e. all rows of its latest
delivery agree. max and min are associative, commutative and idempotent, so
merging a delivery twice or out of order gives the same state, and each
merge is a single grouped aggregation that Spark pre-combines map-side: a
sale_id repeated in a third of all rows still reduces to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.dates import utc_date
from gridmart.operators.ingest import LANDED_SALES_CTE
from gridmart.operators.sqlbase import with_ctes

VALUE_COLUMNS = ("date", "store_id", "product_id", "quantity", "unit_price", "unit_cost", "revenue", "cogs", "source_file")
CURRENT_COLUMNS = ("sale_id",) + VALUE_COLUMNS + ("received_at",)
STATE_COLUMNS = ("sale_id", "newest", "oldest_of_newest")


def _values() -> list[Column]:
    return [F.col(c) for c in VALUE_COLUMNS]


def version_state(landed_sales: DataFrame) -> DataFrame:
    """Mergeable version state of landed rows (rows without a sale_id cannot
    be matched to a later delivery and are left out)."""
    t = F.unix_micros(F.col("received_at"))
    return (
        landed_sales.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.max(F.struct(t.alias("t"), *_values())).alias("newest"),
            F.min(F.struct((-t).alias("t"), *_values())).alias("oldest_of_newest"),
        )
    )


def merge_version_states(*states: DataFrame) -> DataFrame:
    """Combine states (for example the stored state and a new delivery's)."""
    union = states[0].select(*STATE_COLUMNS)
    for s in states[1:]:
        union = union.unionByName(s.select(*STATE_COLUMNS))
    return union.groupBy("sale_id").agg(
        F.max("newest").alias("newest"), F.min("oldest_of_newest").alias("oldest_of_newest")
    )


def current_versions(state: DataFrame) -> DataFrame:
    """Current sales from a version state: one row per id whose latest
    delivery agrees with itself; ids with conflicting latest rows drop out."""
    newest = F.struct(*[F.col("newest")[c].alias(c) for c in VALUE_COLUMNS])
    oldest = F.struct(*[F.col("oldest_of_newest")[c].alias(c) for c in VALUE_COLUMNS])
    return state.where(newest.eqNullSafe(oldest)).select(
        "sale_id",
        *[F.col("newest")[c].alias(c) for c in VALUE_COLUMNS],
        F.timestamp_micros(F.col("newest")["t"]).alias("received_at"),
    )


def upsert_sales_versions(landed_sales: DataFrame) -> DataFrame:
    """Current sales: per sale_id the rows of its latest delivery, when they
    agree; later deliveries replace earlier versions."""
    return current_versions(version_state(landed_sales))


def fact_sales_current(landed_sales: DataFrame, stg_loadshedding: DataFrame) -> DataFrame:
    """The sales fact over current versions only: corrections replace the
    originals and re-sent rows count once; a current version that fails the
    staging rules leaves its id out."""
    from gridmart.operators.marts import fact_sales
    from gridmart.operators.staging import stage_sales_rows

    return fact_sales(stage_sales_rows(upsert_sales_versions(landed_sales)), stg_loadshedding)


def duplicate_sale_ids(landed_sales: DataFrame) -> DataFrame:
    """Sale ids found in two or more landed rows, with their distinct value
    versions and distinct deliveries.

    Few ids repeat, so ids are counted first and only the rows of repeated
    ones are compared.
    """
    known = landed_sales.where(F.col("sale_id").isNotNull())
    repeated = known.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("sale_id")
    versions = F.count_distinct(F.struct(*[F.col(c) for c in VALUE_COLUMNS if c != "source_file"]))
    deliveries = F.count_distinct(F.struct("source_file", "received_at"))
    return known.join(repeated, "sale_id", "left_semi").groupBy("sale_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        versions.cast("bigint").alias("versions"),
        deliveries.cast("bigint").alias("deliveries"),
    )


def late_arrival_profile(landed_sales: DataFrame) -> DataFrame:
    """Rows by days between trading date and the UTC date of file arrival.

    The per-lateness table has one row per distinct lateness, so the share
    is spread with a window over that small table.
    """
    days_late = F.datediff(utc_date("received_at"), F.col("date")).cast("int")
    per = landed_sales.where(F.col("date").isNotNull()).groupBy(days_late.alias("days_late")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VALS = ", ".join(VALUE_COLUMNS)

LATEST_VERSIONS_CTE = """latest AS (
  SELECT * FROM landed_sales WHERE sale_id IS NOT NULL
  QUALIFY received_at = max(received_at) OVER (PARTITION BY sale_id)
)"""
CURRENT_SALES_CTE = f"""current_sales AS (
  SELECT DISTINCT sale_id, {_VALS}, received_at FROM latest
  WHERE sale_id IN (SELECT sale_id FROM latest GROUP BY sale_id HAVING count(DISTINCT row({_VALS})) = 1)
)"""

UPSERT_SALES_VERSIONS_SQL = with_ctes(
    [LANDED_SALES_CTE, LATEST_VERSIONS_CTE, CURRENT_SALES_CTE], "SELECT * FROM current_sales"
)


def _fact_current_sql() -> str:
    from gridmart.operators.marts import fact_sales_cte
    from gridmart.operators.staging import STAGING_CTES, stg_sales_cte

    return with_ctes(
        STAGING_CTES + [LATEST_VERSIONS_CTE, CURRENT_SALES_CTE,
                        stg_sales_cte("stg_current", "current_sales", loaded_at=False),
                        fact_sales_cte("fact_sales_current", "stg_current")],
        "SELECT * FROM fact_sales_current",
    )


FACT_SALES_CURRENT_SQL = _fact_current_sql()

DUPLICATE_SALE_IDS_SQL = with_ctes(
    [LANDED_SALES_CTE],
    """SELECT sale_id, count(*) AS occurrences,
       count(DISTINCT row(date, store_id, product_id, quantity, unit_price, unit_cost, revenue, cogs)) AS versions,
       count(DISTINCT row(source_file, received_at)) AS deliveries
FROM landed_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2""",
)

LATE_ARRIVAL_PROFILE_SQL = with_ctes(
    [LANDED_SALES_CTE],
    """SELECT days_late, rows, rows / sum(rows) OVER () AS share
FROM (SELECT CAST(CAST(timezone('UTC', received_at) AS DATE) - date AS INTEGER) AS days_late, count(*) AS rows
      FROM landed_sales WHERE date IS NOT NULL GROUP BY 1)""",
)


FILE_DATE_PATTERN = r"sales_([0-9]{8})"
FEED_PATTERN = r"^([^/]+)/"


def feed_delivery_profile(raw_sales: DataFrame) -> DataFrame:
    """Per feed folder and month of arrival (UTC): deliveries, distinct files,
    repeat deliveries of a file delivered before, rows, and late rows whose
    trading date precedes the date in their file's name.

    Rows are first reduced to one row per delivery; the repeat test is a
    window per file over that small table.
    """
    from gridmart.functions.dates import parse_iso_date
    from gridmart.functions.text import clean_text

    src = clean_text("source_file")
    file_date = F.try_to_date(F.regexp_extract(src, FILE_DATE_PATTERN, 1), "yyyyMMdd")
    sale_date = parse_iso_date(clean_text("date"))
    late = F.coalesce(sale_date < F.when(F.regexp_extract(src, FILE_DATE_PATTERN, 1) != "", file_date), F.lit(False))
    per_delivery = raw_sales.groupBy(
        F.nullif(F.regexp_extract(src, FEED_PATTERN, 1), F.lit("")).alias("feed"),
        F.date_format(utc_date("received_at"), "yyyy-MM").alias("arrival_month"),
        src.alias("source_file"),
        F.col("received_at"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    order = Window.partitionBy("source_file").orderBy("received_at")
    marked = per_delivery.withColumn("repeat", F.row_number().over(order) > 1)
    return marked.groupBy("feed", "arrival_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.count_if("repeat").cast("bigint").alias("repeat_deliveries"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


def _feed_profile_sql() -> str:
    from gridmart.operators.sqlbase import clean_text_sql, iso_date_sql

    src = clean_text_sql("source_file")
    return f"""SELECT feed, arrival_month, count(*) AS deliveries, count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE rn > 1) AS repeat_deliveries, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(late_rows) AS BIGINT) AS late_rows
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY received_at) AS rn
      FROM (SELECT nullif(regexp_extract(src, '{FEED_PATTERN}', 1), '') AS feed,
                   strftime(CAST(timezone('UTC', received_at) AS DATE), '%Y-%m') AS arrival_month,
                   src AS source_file, received_at, count(*) AS rows,
                   count(*) FILTER (WHERE coalesce(d < CAST(try_strptime(
                       nullif(regexp_extract(src, '{FILE_DATE_PATTERN}', 1), ''), '%Y%m%d') AS DATE), false)) AS late_rows
            FROM (SELECT {src} AS src, received_at, {iso_date_sql(clean_text_sql('date'))} AS d FROM raw_sales)
            GROUP BY 1, 2, 3, 4))
GROUP BY feed, arrival_month"""


FEED_DELIVERY_PROFILE_SQL = _feed_profile_sql()

"""Raw feed schemas, validation rule sets and the column lists of the models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_SALES = _schema(
    ("sale_id", StringType()),
    ("date", StringType()),
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("quantity", DoubleType()),
    ("unit_price", DoubleType()),
    ("unit_cost", DoubleType()),
    ("revenue", DoubleType()),
    ("cogs", DoubleType()),
    ("source_file", StringType()),
    ("received_at", TimestampType()),
)
RAW_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("cost", DoubleType()),
    ("price", DoubleType()),
)
RAW_STORES = _schema(
    ("store_id", StringType()),
    ("name", StringType()),
    ("city", StringType()),
    ("province", StringType()),
)
RAW_CALENDAR = _schema(
    ("date", StringType()),
    ("stage", DoubleType()),
    ("hours_without_power", DoubleType()),
    ("scheduled", BooleanType()),
)
OUTAGE_MONTHS = _schema(
    ("year_month", StringType()),
    ("planned_stage", IntegerType()),
    ("note", StringType()),
)
STAGE_ADJUSTMENTS = _schema(
    ("adj_date", DateType()),
    ("delta", IntegerType()),
)

# Table names of the raw feeds as they are stored, and their schemas.
RAW_TABLES = {
    "raw_sales": RAW_SALES,
    "raw_products": RAW_PRODUCTS,
    "raw_stores": RAW_STORES,
    "outage_calendar": RAW_CALENDAR,
    "outage_months": OUTAGE_MONTHS,
    "stage_adjustments": STAGE_ADJUSTMENTS,
}


@dataclass(frozen=True)
class RuleSet:
    """Validation rules of one dataset, applied before cleaning.

    required: columns that must exist, matched by exact name.
    not_null: a row is dropped when any of these is NULL (NaN counts as NULL).
    positive: a row is dropped unless each of these is above zero.
    default_source: lineage name of the feed when rows carry no file name.
    """

    dataset: str
    raw_table: str
    landed_table: str
    required: tuple[str, ...]
    not_null: tuple[str, ...]
    positive: tuple[str, ...]
    default_source: str
    source_column: str | None = None


# Rule sets of the four feeds: required columns, not-null columns and
# columns that must be above zero.
SALES_RULES = RuleSet(
    dataset="sales",
    raw_table="raw_sales",
    landed_table="landed_sales",
    required=("sale_id", "date", "store_id", "product_id", "quantity", "unit_price", "revenue"),
    not_null=("sale_id", "date", "store_id", "product_id"),
    positive=("quantity", "unit_price", "revenue"),
    default_source="sales.csv",
    source_column="source_file",
)
PRODUCTS_RULES = RuleSet(
    dataset="products",
    raw_table="raw_products",
    landed_table="landed_products",
    required=("product_id", "name", "category", "cost", "price"),
    not_null=("product_id", "name"),
    positive=("cost", "price"),
    default_source="products.csv",
)
STORES_RULES = RuleSet(
    dataset="stores",
    raw_table="raw_stores",
    landed_table="landed_stores",
    required=("store_id", "name", "city", "province"),
    not_null=("store_id", "name"),
    positive=(),
    default_source="stores.csv",
)
CALENDAR_RULES = RuleSet(
    dataset="loadshedding",
    raw_table="outage_calendar",
    landed_table="landed_loadshedding",
    required=("date", "stage", "hours_without_power"),
    not_null=("date", "stage"),
    positive=(),
    default_source="loadshedding.csv",
)

RULE_SETS = (SALES_RULES, PRODUCTS_RULES, STORES_RULES, CALENDAR_RULES)

# Output columns of the models, in order.
FACT_SALES_COLUMNS = (
    "sale_id", "sale_date", "store_id", "product_id", "quantity", "unit_price",
    "unit_cost", "revenue", "cogs", "gross_profit", "loadshed_stage", "loadshed_hours",
    "was_loadshedding", "loadshed_severity", "sale_year", "sale_month", "sale_month_name",
    "sale_day_of_week", "is_weekend",
)
MART_MONTHLY_COLUMNS = (
    "sale_year", "sale_month", "sale_month_name", "store_id", "total_transactions",
    "total_units_sold", "total_revenue", "total_cogs", "total_gross_profit",
    "gross_margin_pct", "avg_loadshed_stage", "total_loadshed_hours",
    "days_with_loadshedding", "weekend_revenue", "weekday_revenue",
)

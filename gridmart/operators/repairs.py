"""Repair quarantined sales from what their own rows say."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.text import clean_text
from gridmart.operators.ingest import above_zero, ingest_sales, present_value, sales_reject_reason, sales_rejects
from gridmart.operators.staging import stage_sales_rows


def repair_rejected_sales(raw_sales: DataFrame, loaded_at: datetime) -> tuple[DataFrame, DataFrame]:
    """(repaired, left): rejected sales that can be staged after all, with the
    reason they were rejected for, and the rejected rows that can't.

    A date written dd/MM/yyyy is read as such. Missing revenue becomes
    quantity x unit price. Nothing else is guessed, and zero or negative
    revenue stays rejected.
    """
    rejects = sales_rejects(raw_sales)
    iso_date = F.regexp_replace(clean_text("date"), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    missing = ~present_value(rejects, "revenue") & above_zero(rejects, "quantity") & above_zero(rejects, "unit_price")
    revenue = F.when(missing, F.round(F.col("quantity") * F.col("unit_price"), 2)).otherwise(F.col("revenue"))
    tried = rejects.withColumn("as_sent", F.struct("date", "revenue")).withColumns({"date": iso_date, "revenue": revenue})
    tried = tried.withColumn("still", sales_reject_reason(tried))
    repaired = stage_sales_rows(ingest_sales(tried.where("still IS NULL").drop("as_sent", "still"), loaded_at), ("reason",))
    left = tried.where("still IS NOT NULL").withColumns({"date": F.col("as_sent.date"), "revenue": F.col("as_sent.revenue")})
    return repaired, left.select(rejects.columns)

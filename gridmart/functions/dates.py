"""Date parsing and calendar attributes.

All expressions work on DateType values or on instants converted through
epoch arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Full English month names, January first, and day names, Monday first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def parse_iso_date(col: Column | str) -> Column:
    """Date written as yyyy-MM-dd, or NULL when the text is not a real date.

    The shape test pins the exact form; the native string-to-date cast then
    rejects impossible days such as 2024-02-30.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(micros_per_day)).cast("int"))


def is_weekend(date_col: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (weekday() counts Monday as 0)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(F.weekday(c) >= 5, F.lit(1)).otherwise(F.lit(0))


def month_name(date_col: Column | str) -> Column:
    """Full English month name (a lookup, cheaper than formatting each date)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(c))


def day_name(date_col: Column | str) -> Column:
    """Full English day name."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(c) + 1)


def date_attributes(date_col: str) -> dict[str, Column]:
    """Year, month, full English month and day names and the weekend flag."""
    d = F.col(date_col)
    return {
        "sale_year": F.year(d),
        "sale_month": F.month(d),
        "sale_month_name": month_name(d),
        "sale_day_of_week": day_name(d),
        "is_weekend": is_weekend(d),
    }

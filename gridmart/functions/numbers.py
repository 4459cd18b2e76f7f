"""Numeric casts with the rounding rules of the models."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(5, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(col: Column | str, name: str = "value", dtype: DecimalType = MONEY) -> Column:
    """Round half up to two places into a narrow decimal.

    NaN becomes NULL. A value too wide for the type raises an error instead of
    turning NULL, whatever the session's ANSI setting. The range is checked on
    the double, so the cast itself stays on Spark's compact decimal path.
    """
    c = _col(col)
    half_unit = Decimal(1).scaleb(-dtype.scale) / 2
    bound = float(Decimal(10) ** (dtype.precision - dtype.scale) - half_unit)
    too_wide = (F.abs(c) >= F.lit(bound)) & ~F.isnan(c)
    return F.when(
        too_wide,
        F.raise_error(F.concat(F.lit(f"{name} does not fit decimal({dtype.precision},{dtype.scale}): "), c.cast("string"))),
    ).otherwise(c.cast(dtype)).cast(dtype)


def half_even_int(col: Column | str) -> Column:
    """Nearest integer, halves to even (2.5 to 2, 3.5 to 4); NaN becomes NULL."""
    c = _col(col)
    return F.bround(F.when(~F.isnan(c), c), 0).cast("int")


def half_up_double(col: Column | str, scale: int = 2) -> Column:
    """Round half up on the decimal value, returned as double."""
    return F.round(_col(col), scale).cast("double")


def fit_decimal(col: Column | str, dtype: DecimalType, name: str = "value") -> Column:
    """Cast a decimal expression to dtype (half up), raising when it does not fit."""
    c = _col(col)
    limit = Decimal(10) ** (dtype.precision - dtype.scale)
    rounded = F.round(c, dtype.scale)
    return F.when(
        F.abs(rounded) >= F.lit(limit),
        F.raise_error(F.concat(F.lit(f"{name} does not fit decimal({dtype.precision},{dtype.scale}): "), rounded.cast("string"))),
    ).otherwise(rounded).cast(dtype)


def mean_as_double(col: Column | str) -> Column:
    """Mean of the non-NULL values: the exact (decimal) sum as a double over
    the count; NULL when there are none. Independent of row order."""
    c = _col(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def ratio_as_double(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator in double precision; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))

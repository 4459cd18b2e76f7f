"""Helpers to assemble the reference SQL that tests run on DuckDB.

Each operator module keeps the SQL of what it computes as a top-level
constant beside its Spark code; the raw feeds are expected as views named
after their tables. These helpers only join CTE definitions together.
"""

from __future__ import annotations

from gridmart.functions.text import WHITESPACE_CODE_POINTS

# DuckDB expression for the whitespace set of gridmart.functions.text.
WS_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)


def clean_text_sql(col: str) -> str:
    return f"nullif(trim({col}, {WS_SQL}), '')"


def iso_date_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def money_sql(col: str, precision: int = 10) -> str:
    """Half-up rounding of a double to two places, NaN as NULL."""
    return f"CAST(CAST(CASE WHEN NOT isnan({col}) THEN {col} END AS DECIMAL(18,6)) AS DECIMAL({precision},2))"


def with_ctes(ctes: list[str], select: str) -> str:
    """A WITH query over the given CTE definitions (``name AS (...)``)."""
    return "WITH " + ",\n".join(ctes) + "\n" + select

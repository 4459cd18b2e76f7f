"""Size-checked broadcast of small join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension or calendar may have to be broadcast.
# Beyond it the join is left to the planner (sort-merge join, with adaptive
# skew splitting for hot keys).
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that df has at most max_rows rows.

    The count runs one small job over the (small) side itself, never over the
    large side of the join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

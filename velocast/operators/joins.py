"""Joins against small tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side that is broadcast; beyond it the join shuffles both sides.
BROADCAST_MAX_ROWS = 200_000


def join_small(df: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``df`` to ``small``, broadcasting ``small`` only if it is proven small.

    The row count of ``small`` is measured first (one cheap job over an
    already small table); above ``max_rows`` the join is left to the
    planner, which shuffles both sides.
    """
    rows = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if rows <= max_rows else small
    return df.join(side, on=on, how=how)

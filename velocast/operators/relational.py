"""General relational steps used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_at_extreme(df: DataFrame, col: str, which: str = "min") -> DataFrame:
    """All rows whose ``col`` equals the table's minimum, maximum, or either.

    The extreme is a scalar subquery, so ties are all kept and the table is
    never collected.
    """
    lo = df.agg(F.min(col)).scalar()
    hi = df.agg(F.max(col)).scalar()
    if which == "min":
        cond = F.col(col) == lo
    elif which == "max":
        cond = F.col(col) == hi
    elif which == "both":
        cond = (F.col(col) == lo) | (F.col(col) == hi)
    else:
        raise ValueError(f"which must be min, max or both, not {which!r}")
    return df.where(cond)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def group_representative(cols: Sequence[str], order: str = "id") -> Column:
    """Values of ``cols`` taken together from the group's row with the smallest ``order``."""
    return F.min_by(F.struct(*cols), F.col(order))


def key_violations(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keys that occur more than once, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).count().where(F.col("count") > 1)

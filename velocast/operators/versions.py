"""Current versions of readings.

The hourly table stores every version of a reading: exact repeats of a
row and later corrections with the same id. The current reading of an id
is its version with the latest ``recorded_at``.

The rank is a ``row_number`` window partitioned by the key with a filter on
rank 1. Catalyst plans it as a partial per-partition group limit before the
shuffle and a final one after it, so an id with very many copies sends at
most one row per input partition across the network, and unused columns are
pruned before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (give descending columns for latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_readings(hours: DataFrame, key: str = "id", recorded_at: str = "recorded_at") -> DataFrame:
    """Per id, the row with the latest ``recorded_at`` (rows equal in both are copies)."""
    return latest_per_key(hours, [key], [F.col(recorded_at).desc()])

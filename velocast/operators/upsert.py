"""Merging new reading versions into the hourly table.

Each reading id keeps one row: its version with the greatest recorded_at.
On equal recorded_at a feed version wins over a stored one, and among feed
versions the largest (batch_id, line_no) wins. The merge is a single
``row_number`` per id over the union, so exact repeats collapse and
merging the same feed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.operators.joins import join_small
from velocast.operators.versions import latest_per_key
from velocast.sources.tables import HOURS_COLUMNS, RECORD_COLUMNS


def feed_versions(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid feed readings as hourly-table versions.

    recorded_at is the line's received_at, station_id the uploader and
    zone_id that station's zone (null for an unknown station).
    """
    zones = stations.select("station_id", "zone_id")
    with_zone = join_small(readings, zones, on="station_id", how="left")
    return with_zone.select(
        *RECORD_COLUMNS, "station_id", "zone_id", F.col("received_at").alias("recorded_at"),
        F.lit(1).alias("__source"), "batch_id", "line_no",
    )


def merge_versions(hours: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per id: the winning version over the stored table and the new versions."""
    stored = hours.select(
        *HOURS_COLUMNS, F.lit(0).alias("__source"),
        F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("line_no"),
    )
    both = stored.unionByName(versions.select(*stored.columns))
    order = [
        F.col("recorded_at").desc(), F.col("__source").desc(),
        F.col("batch_id").desc_nulls_last(), F.col("line_no").desc_nulls_last(),
    ]
    return latest_per_key(both, ["id"], order).select(*HOURS_COLUMNS)

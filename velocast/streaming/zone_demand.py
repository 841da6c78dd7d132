"""Per-zone, per-hour demand from a stream of reading versions.

A version counts if it is on time: ts is set and recorded_at is at most 48
hours after ts. Late versions go to a side table instead. Of the on-time
versions of an id, the one with the latest recorded_at counts, so a later
correction replaces the earlier contribution.

The stream appends versions to two tables with Spark's file sink, whose
commit log makes every micro-batch land exactly once, also after a restart
from the checkpoint. The hourly result is a view over the version table
that keeps the latest on-time version per id; reading it after any batch
gives the result for everything that has arrived, independent of how the
arrivals were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.versions import current_readings
from velocast.sources.tables import HOURS_SCHEMA

LATE_AFTER = "INTERVAL 48 HOURS"


def on_time(ts: str = "ts", recorded_at: str = "recorded_at") -> Column:
    return F.col(ts).isNotNull() & (F.col(recorded_at) <= F.col(ts) + F.expr(LATE_AFTER))


def is_late(ts: str = "ts", recorded_at: str = "recorded_at") -> Column:
    return F.col(ts).isNotNull() & (F.col(recorded_at) > F.col(ts) + F.expr(LATE_AFTER))


VERSION_COLUMNS = ["id", "zone_id", "ts", "demand", "recorded_at"]


def start_streams(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1000,
                  available_now: bool = True):
    """Start the on-time and late version streams; returns the two streaming queries."""
    src = (
        spark.readStream.schema(HOURS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    versions = (
        src.where(on_time()).select(*VERSION_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/versions")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/versions")
        .trigger(**trigger)
        .start()
    )
    late = (
        src.where(is_late()).select(*VERSION_COLUMNS, "station_id")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/late")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/late")
        .trigger(**trigger)
        .start()
    )
    return versions, late


def hour_start() -> Column:
    """Full hour of ``ts``, built from its date and hour so that no session time zone takes part."""
    return F.expr("cast(to_date(ts) as timestamp_ntz) + make_dt_interval(0, hour(ts))")


def hourly_zone_demand(versions: DataFrame) -> DataFrame:
    """Counted ids, mean and maximum demand per (zone_id, hour_start) over on-time versions."""
    counted = current_readings(versions)
    return counted.groupBy("zone_id", hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("demand").alias("avg_demand"),
        F.max("demand").alias("max_demand"),
    )


def run_hourly_zone_demand(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream everything available from ``source_dir`` and return the hourly zone result."""
    for q in start_streams(spark, source_dir, out_dir, files_per_batch):
        q.awaitTermination()
    versions = spark.read.parquet(f"{out_dir}/versions")
    return hourly_zone_demand(versions).select(
        "zone_id", F.col("hour_start").cast("timestamp_ntz").alias("hour_start"), "readings", "avg_demand", "max_demand"
    )


def late_versions(hours: DataFrame) -> DataFrame:
    """Late versions per (zone_id, day of ts): count and largest delay in hours.

    Rows equal in id and recorded_at are one version; they are collapsed by
    a map-side combined aggregate before counting.
    """
    versions = hours.where(is_late()).groupBy("id", "recorded_at").agg(
        F.first("zone_id").alias("zone_id"), F.first("ts").alias("ts")
    )
    delay = F.expr("timestampdiff(MICROSECOND, ts, recorded_at)") / F.lit(3_600_000_000.0)
    return versions.groupBy("zone_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("late_versions"), F.max(delay).alias("max_delay_hours")
    )


HOURLY_ZONE_DEMAND_SQL = """
WITH v AS (SELECT * FROM demand_hours WHERE ts IS NOT NULL AND recorded_at <= ts + INTERVAL 48 HOUR
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) = 1)
SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(demand) AS avg_demand,
       max(demand) AS max_demand
FROM v GROUP BY 1, 2
"""

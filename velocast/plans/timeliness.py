"""Reports on how late reading versions arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from velocast.sources.tables import demand_hours
from velocast.streaming.zone_demand import late_versions


def late_readings_report(spark, tables_dir):
    """Per zone and day of ts: versions recorded more than 48 hours late, and the largest delay."""
    return late_versions(demand_hours(spark, tables_dir))


LATE_READINGS_REPORT_SQL = """
WITH v AS (SELECT DISTINCT id, recorded_at, zone_id, ts FROM demand_hours
           WHERE ts IS NOT NULL AND recorded_at > ts + INTERVAL 48 HOUR)
SELECT zone_id, CAST(ts AS DATE) AS day, count(*) AS late_versions,
       max(date_diff('microsecond', ts, recorded_at)) / 3600000000.0 AS max_delay_hours
FROM v GROUP BY 1, 2
"""


def zone_late_share(spark, tables_dir):
    """Per zone and month of ts: reading versions, and how many were recorded more than 48 hours late."""
    versions = demand_hours(spark, tables_dir).where("ts is not null").select(
        "id", "recorded_at", "zone_id", "ts").distinct()
    late = F.col("recorded_at") > F.col("ts") + F.expr("interval 48 hours")
    month = F.to_date(F.date_format("ts", "yyyy-MM-01")).alias("month")
    counted = versions.groupBy("zone_id", month).agg(
        F.count("*").alias("versions"), F.count_if(late).alias("late_versions"))
    return counted.withColumn("late_share", F.col("late_versions") / F.col("versions")).orderBy("zone_id", "month")


ZONE_LATE_SHARE_SQL = """
WITH v AS (SELECT DISTINCT id, recorded_at, zone_id, ts FROM demand_hours WHERE ts IS NOT NULL)
SELECT zone_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS versions,
       count(*) FILTER (WHERE recorded_at > ts + INTERVAL 48 HOUR) AS late_versions,
       count(*) FILTER (WHERE recorded_at > ts + INTERVAL 48 HOUR) / count(*) AS late_share
FROM v GROUP BY 1, 2
"""

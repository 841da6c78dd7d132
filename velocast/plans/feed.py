"""Feed ingestion jobs: parse uploads, quarantine bad lines, upsert the hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.joins import join_small
from velocast.operators.upsert import feed_versions, merge_versions
from velocast.operators.versions import current_readings
from velocast.plans.monthly import refresh_monthly_summary
from velocast.plans.sql_parts import with_current
from velocast.session import fresh_dir
from velocast.sources import feed as FD
from velocast.sources.sinks import current_version, publish, read_published
from velocast.sources.tables import demand_hours, feed_lines, stations


def ingest(spark: SparkSession, feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Classify the counted uploads once, store them, and return (valid readings, quarantine).

    The classified lines are published partitioned by status, so the valid
    rows and the quarantine are each read back from their own partition.
    """
    classified = FD.parse_feed(feed).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    )
    publish(classified, f"{out_dir}/lines", partition_by=["status"])
    stored = read_published(spark, f"{out_dir}/lines", schema=classified.schema)
    valid = FD.valid_readings(stored.where(F.col("status") == "valid"))
    quarantine = FD.rejected_lines(stored.where(F.col("status") == "rejected"))
    return valid, quarantine


_NUMBERS_OK = " AND ".join(
    f"(f[{i}] = '' OR regexp_full_match(f[{i}], '{FD.NUMBER_PATTERN[1:-2]}'))" for i in range(7, 12)
)

# Classified lines of the counted uploads, stated in SQL.
_CLASSIFIED = f"""
up AS (SELECT file_name, batch_id, min(received_at) AS first_received FROM feed_lines GROUP BY 1, 2),
win AS (SELECT batch_id FROM up
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY first_received, batch_id) = 1),
l AS (SELECT *, string_split(line, ',') AS f FROM feed_lines
      WHERE batch_id IN (SELECT batch_id FROM win) AND line <> '' AND line <> '{FD.HEADER}'),
c AS (SELECT *, CASE
        WHEN len(f) <> 11 THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], '{FD.INTEGER_PATTERN[1:-2]}')
                  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_id'
        WHEN NOT (regexp_full_match(f[2], '{FD.TIMESTAMP_PATTERN[1:-2]}')
                  AND TRY_CAST(f[2] AS TIMESTAMP) IS NOT NULL) THEN 'bad_timestamp'
        WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number' END AS reason
      FROM l),
v AS (SELECT batch_id, station_id, file_name, line_no, received_at,
             CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS TIMESTAMP) AS ts,
             nullif(f[3], '') AS season, nullif(f[4], '') AS holiday, nullif(f[5], '') AS workingday,
             nullif(f[6], '') AS weather, CAST(nullif(f[7], '') AS DOUBLE) AS temp,
             CAST(nullif(f[8], '') AS DOUBLE) AS temp_feel, CAST(nullif(f[9], '') AS DOUBLE) AS humidity,
             CAST(nullif(f[10], '') AS DOUBLE) AS windspeed, CAST(nullif(f[11], '') AS DOUBLE) AS demand
      FROM c WHERE reason IS NULL)
"""

FEED_INGEST_SQL = "WITH " + _CLASSIFIED + "SELECT * FROM v"

FEED_REJECT_COUNTS_SQL = "WITH " + _CLASSIFIED + """
SELECT station_id, reason, count(*) AS lines FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

_MERGED = _CLASSIFIED + """,
both_versions AS (
  SELECT id, ts, season, holiday, workingday, weather, temp, temp_feel, humidity, windspeed, demand,
         station_id, zone_id, recorded_at, 0 AS src, NULL::BIGINT AS batch_id, NULL::INTEGER AS line_no
  FROM demand_hours
  UNION ALL
  SELECT v.id, v.ts, v.season, v.holiday, v.workingday, v.weather, v.temp, v.temp_feel, v.humidity,
         v.windspeed, v.demand, v.station_id, s.zone_id, v.received_at, 1, v.batch_id, v.line_no
  FROM v LEFT JOIN stations s USING (station_id)),
merged AS (SELECT * FROM both_versions
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC, src DESC,
                                      batch_id DESC NULLS LAST, line_no DESC NULLS LAST) = 1)
"""

HOURS_UPSERT_SQL = "WITH " + _MERGED + """
SELECT id, ts, season, holiday, workingday, weather, temp, temp_feel, humidity, windspeed, demand,
       station_id, zone_id, recorded_at
FROM merged
"""


def feed_ingest(spark, tables_dir, out_dir=None):
    """Typed readings of the valid lines of each file's earliest upload."""
    valid, _ = ingest(spark, feed_lines(spark, tables_dir), out_dir or fresh_dir(spark, "feed_ingest"))
    return valid


def feed_reject_counts(spark, tables_dir):
    """Rejected lines per uploading station and rejection reason."""
    return FD.reject_counts(FD.parse_feed(feed_lines(spark, tables_dir)))


def upsert(spark: SparkSession, hours_base: str, feed: DataFrame, station_table: DataFrame,
           work_dir: str) -> DataFrame:
    """Merge the feed into the published hourly table at ``hours_base``.

    The version read before the merge stays in place as the copy of the
    table before the change; the merged rows become the new current version.
    A stop before the new version commits leaves the old one current.
    """
    valid, _ = ingest(spark, feed, work_dir)
    before = read_published(spark, hours_base)
    merged = merge_versions(before, feed_versions(valid, station_table))
    publish(merged, hours_base)
    return read_published(spark, hours_base)


def hours_upsert(spark, tables_dir, work_dir=None):
    """The hourly table after merging the parsed feed: each id keeps its latest version."""
    work = work_dir or fresh_dir(spark, "hours_upsert")
    hours_base = f"{work}/hours"
    publish(demand_hours(spark, tables_dir), hours_base)
    return upsert(spark, hours_base, feed_lines(spark, tables_dir), stations(spark, tables_dir), f"{work}/feed")


def changes_by_month(before: DataFrame, after: DataFrame, fed: DataFrame) -> DataFrame:
    """Readings and mean demand per year and month of ``ts`` before and after a merge.

    ``before`` and ``after`` have one row per id; ``fed`` holds the merged-in versions. On equal times a
    fed version wins, so a reading came from the feed if one of its fed versions has its ``recorded_at``.
    Readings without ``ts`` are not counted.
    """
    keys = ["id", "recorded_at"]
    marks = fed.select(*keys).distinct().withColumn("fed", F.lit(True))
    old = before.select("ts", "demand", F.lit(False).alias("merged"), F.lit(False).alias("fed"))
    new = join_small(after.select(*keys, "ts", "demand"), marks, on=keys).select(
        "ts", "demand", F.lit(True).alias("merged"), F.coalesce("fed", F.lit(False)).alias("fed"))
    merged = F.col("merged")
    return old.unionByName(new).where("ts is not null").groupBy(
        F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count_if(~merged).alias("readings_before"), F.count_if(merged).alias("readings_after"),
        F.count_if("fed").alias("from_feed"),
        F.avg(F.when(~merged, F.col("demand"))).alias("average_demand_before"),
        F.avg(F.when(merged, F.col("demand"))).alias("average_demand_after"))


def feed_refresh_job(spark, tables_dir, out_dir=None):
    """Merge the feed into the stored hourly table, refresh the stored monthly summary and report changes by month.

    Below ``out_dir``: ``hours`` (whose versions before the merge stay), ``summary`` (to be read with
    ``stored_monthly_summary``; months that the merge leaves alone keep their files) and ``feed`` (classified
    lines, rejected ones with their reason). Each run starts from the stored hourly table if there is one, so
    running again with the same feed changes nothing, also after a stop.
    """
    out = out_dir or fresh_dir(spark, "feed_refresh")
    hours = f"{out}/hours"
    if current_version(spark, hours) is None:
        publish(current_readings(demand_hours(spark, tables_dir)), hours)
    before = read_published(spark, hours)
    valid, _ = ingest(spark, feed_lines(spark, tables_dir), f"{out}/feed")
    fed = feed_versions(valid, stations(spark, tables_dir))
    publish(merge_versions(before, fed), hours)
    after = read_published(spark, hours)
    refresh_monthly_summary(after, f"{out}/summary")
    return changes_by_month(before, after, fed)


FEED_REFRESH_SQL = with_current(_MERGED) + """,
sides AS (SELECT ts, demand, false AS merged, 0 AS src FROM cur
          UNION ALL SELECT ts, demand, true, src FROM merged)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) FILTER (NOT merged) AS readings_before, count(*) FILTER (merged) AS readings_after,
       count(*) FILTER (src = 1) AS from_feed, avg(demand) FILTER (NOT merged) AS average_demand_before,
       avg(demand) FILTER (merged) AS average_demand_after
FROM sides WHERE ts IS NOT NULL GROUP BY 1, 2
"""

"""The history of readings: every version with the time it was valid, to reproduce past reports and trace corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.operators.upsert import feed_versions
from velocast.operators.versions import latest_per_key
from velocast.plans.feed import _MERGED, ingest
from velocast.session import fresh_dir
from velocast.sources.sinks import current_version, publish, read_published
from velocast.sources.tables import HOURS_COLUMNS, demand_hours, feed_lines, stations

# The values of a version, whose changes the history names.
VALUE_COLUMNS = [c for c in HOURS_COLUMNS if c not in ("id", "recorded_at")]
# Where a version came from; decides between versions recorded at the same time.
_ORIGIN = ["__source", "batch_id", "line_no"]
HISTORY_COLUMNS = ["id", "valid_from", "valid_to", *VALUE_COLUMNS, "changed_columns"]


def version_history(versions: DataFrame) -> DataFrame:
    """Each version with the time it was valid and the columns in which it differs from the one before.

    One row stays per ``id`` and ``recorded_at``: a feed version before a stored one, then the one with the
    largest ``batch_id, line_no``. Nulls are equal. The first version has no changed columns.
    """
    one = latest_per_key(versions, ["id", "recorded_at"], [F.col(c).desc_nulls_last() for c in _ORIGIN])
    own = Window.partitionBy("id").orderBy("recorded_at")
    earlier = F.lag(F.struct(*VALUE_COLUMNS)).over(own)
    changed = F.array_compact(F.array(*(
        F.when(F.col("_earlier").isNotNull() & ~F.col(c).eqNullSafe(F.col("_earlier")[c]), c) for c in VALUE_COLUMNS)))
    return one.withColumn("valid_to", F.lead("recorded_at").over(own)).withColumn("_earlier", earlier).select(
        "id", F.col("recorded_at").alias("valid_from"), "valid_to", *VALUE_COLUMNS, changed.alias("changed_columns"), *_ORIGIN)


def readings_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The readings table as it stood at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*(F.col("valid_from" if c == "recorded_at" else c).alias(c) for c in HOURS_COLUMNS))


def reading_version_history(spark, tables_dir, out_dir=None):
    """Add the valid feed lines to the stored history of readings and return it.

    The history begins with the versions of the hourly table. Adding the same uploads again changes nothing.
    """
    out = out_dir or fresh_dir(spark, "reading_history")
    if current_version(spark, f"{out}/history") is None:
        origin = [F.lit(0).alias("__source"), F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("line_no")]
        held = demand_hours(spark, tables_dir).select(*HOURS_COLUMNS, *origin)
    else:
        held = read_published(spark, f"{out}/history").withColumnRenamed("valid_from", "recorded_at")
    valid, _ = ingest(spark, feed_lines(spark, tables_dir), f"{out}/feed")
    fed = feed_versions(valid, stations(spark, tables_dir))
    columns = [*HOURS_COLUMNS, *_ORIGIN]
    publish(version_history(held.select(*columns).unionByName(fed.select(*columns))), f"{out}/history")
    return read_published(spark, f"{out}/history").select(*HISTORY_COLUMNS)


READING_VERSION_HISTORY_SQL = "WITH " + _MERGED + f""",
h AS (SELECT * FROM both_versions
      QUALIFY row_number() OVER (PARTITION BY id, recorded_at ORDER BY src DESC, batch_id DESC NULLS LAST,
                                 line_no DESC NULLS LAST) = 1)
SELECT id, recorded_at AS valid_from, lead(recorded_at) OVER own AS valid_to, {", ".join(VALUE_COLUMNS)},
       CASE WHEN row_number() OVER own = 1 THEN [] ELSE list_filter([
         {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER own THEN '{c}' END" for c in VALUE_COLUMNS)}],
         lambda x: x IS NOT NULL) END AS changed_columns
FROM h WINDOW own AS (PARTITION BY id ORDER BY recorded_at)
"""

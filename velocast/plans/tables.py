"""Table checks and basic listings of the hourly readings of a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import cleaning as C
from velocast.operators.sampling import half_sample
from velocast.operators.versions import current_readings
from velocast.plans.sql_parts import with_current
from velocast.session import stored
from velocast.sources.tables import HOURS_COLUMNS, RECORD_COLUMNS, demand_hours

log = logging.getLogger(__name__)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and, per column, its type and non-null count, over all stored rows."""
    return C.profile(demand_hours(spark, tables_dir))


_PROFILE_TYPES = {
    "id": "bigint", "ts": "timestamp", "season": "string", "holiday": "string",
    "workingday": "string", "weather": "string", "temp": "double", "temp_feel": "double",
    "humidity": "double", "windspeed": "double", "demand": "double", "station_id": "bigint",
    "zone_id": "bigint", "recorded_at": "timestamp",
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS rows "
    f"FROM demand_hours"
    for c, t in _PROFILE_TYPES.items()
)


def table_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table extent: rows, distinct ids, and earliest/latest ts, demand, recorded_at."""
    return C.table_extent(demand_hours(spark, tables_dir))


TABLE_EXTENT_SQL = """
SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(ts) AS min_ts, max(ts) AS max_ts,
       min(demand) AS min_demand, max(demand) AS max_demand,
       min(recorded_at) AS min_recorded_at, max(recorded_at) AS max_recorded_at
FROM demand_hours
"""


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with copies, distinct versions and whether the rows differ."""
    return C.duplicate_ids(demand_hours(spark, tables_dir))


# Rows of an id are identical exactly when every column is constant among them (nulls equal).
_COLUMN_VARIES = " OR ".join(
    f"count(DISTINCT {c}) > 1 OR (count(DISTINCT {c}) = 1 AND count({c}) < count(*))"
    for c in HOURS_COLUMNS
)

DUPLICATE_ID_REPORT_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT recorded_at) AS versions, ({_COLUMN_VARIES}) AS differing
FROM demand_hours GROUP BY id HAVING count(*) > 1
"""


def first_rows_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` current readings by ts (nulls last), then id."""
    return C.first_rows(current_readings(demand_hours(spark, tables_dir)), n)


FIRST_ROWS_PREVIEW_SQL = with_current() + f"""
SELECT {', '.join(RECORD_COLUMNS)} FROM cur ORDER BY ts ASC NULLS LAST, id ASC LIMIT 20
"""


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete current readings (the analysis input), all years."""
    return C.clean_complete_rows(current_readings(demand_hours(spark, tables_dir)))


def clean_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned analysis input, after logging the profile before and after cleaning."""
    cur = current_readings(demand_hours(spark, tables_dir))
    cleaned = C.clean_complete_rows(cur)
    for r in C.cleaning_report(cur, cleaned).collect():
        log.info("cleaning %s: %s non-null %s of %s rows", r.stage, r.column_name, r.non_null, r.rows)
    return cleaned


_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in RECORD_COLUMNS]
    + [f"{c} <> ''" for c in ["season", "holiday", "workingday", "weather"]]
)

CLEAN_COMPLETE_ROWS_SQL = with_current() + f"""
SELECT DISTINCT {', '.join(RECORD_COLUMNS)} FROM cur WHERE {_COMPLETE}
"""


def exact_half_sample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A seeded sample of exactly floor(n / 2) current reading ids, with ts and demand."""
    cur = current_readings(demand_hours(spark, tables_dir)).select("id", "ts", "demand")
    return half_sample(stored(cur, "current_readings"), "id", seed)

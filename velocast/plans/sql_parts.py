"""Shared pieces of the SQL statements that state what the jobs return.

The statements run over views named after the stored tables. They are plain
ANSI-style SQL with window ``QUALIFY`` and are used to check the Spark jobs.
"""

# Current version of each reading: its row with the latest recorded_at.
CURRENT = (
    "cur AS (SELECT * FROM demand_hours "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) = 1)"
)

# Current readings of one calendar year, null ts excluded.
YEAR_2017 = (
    "yr AS (SELECT * FROM cur WHERE ts >= TIMESTAMP '2017-01-01 00:00:00' "
    "AND ts < TIMESTAMP '2018-01-01 00:00:00')"
)

TEMP_CATEGORY = (
    "CASE WHEN temp_feel IS NULL THEN NULL WHEN temp_feel < 10 THEN 'Cold' "
    "WHEN temp_feel > 10 AND temp_feel < 25 THEN 'Mild' WHEN temp_feel > 25 THEN 'Hot' ELSE '' END"
)

HUMIDITY_CATEGORY = (
    "CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 55 THEN 'Dry' "
    "WHEN humidity > 55 AND humidity < 65 THEN 'Sticky' ELSE 'Oppressive' END"
)

WEATHER_LABEL = (
    "CASE WHEN weather IN ('Clear or partly cloudy', 'Mist', 'Light snow or rain', "
    "'heavy rain/ice pellets/snow + fog') THEN weather END"
)

HOUR_NUMBER = "strftime(ts, '%H')"
MONTH_NUMBER = "strftime(ts, '%m')"
WEEK_NUMBER = (
    "lpad(CAST((dayofyear(CAST(ts AS DATE) + CAST((8 - isodow(ts)) % 7 AS INTEGER)) + 6) // 7 "
    "AS VARCHAR), 2, '0')"
)
WEEK_END = "CAST(ts AS DATE) + CAST((7 - isodow(ts)) % 7 AS INTEGER)"


def with_current(*ctes: str) -> str:
    return "WITH " + ", ".join([CURRENT, *ctes])

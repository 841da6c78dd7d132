"""Report jobs over the hourly readings of a data folder.

Each job reads ``demand_hours``, keeps the current version of every
reading, builds the layout its report runs on and returns the report.
The ``*_SQL`` constants state the same results in SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import reports as R
from velocast.operators.normalize import coded_tables, keyed_readings
from velocast.operators.versions import current_readings
from velocast.plans.sql_parts import (
    HOUR_NUMBER, HUMIDITY_CATEGORY, MONTH_NUMBER, TEMP_CATEGORY, WEATHER_LABEL, WEEK_NUMBER,
    YEAR_2017, with_current,
)
from velocast.sources.tables import demand_hours


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_readings(demand_hours(spark, tables_dir))


def keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_readings(current(spark, tables_dir))


def coded(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return coded_tables(current(spark, tables_dir))


def coldest_moments(spark, tables_dir):
    return R.coldest_moments(keyed(spark, tables_dir))


COLDEST_MOMENTS_SQL = with_current() + """
SELECT ts, demand FROM cur WHERE temp = (SELECT min(temp) FROM cur)
"""


def workingday_conditions(spark, tables_dir, year=2017):
    return R.workingday_conditions(keyed(spark, tables_dir), year)


WORKINGDAY_CONDITIONS_SQL = with_current(YEAR_2017) + """
SELECT workingday, avg(windspeed) AS avg_windspeed, max(windspeed) AS max_windspeed,
       min(windspeed) AS min_windspeed, avg(humidity) AS avg_humidity,
       max(humidity) AS max_humidity, min(humidity) AS min_humidity
FROM yr GROUP BY workingday
"""


def top_week_demand(spark, tables_dir, year=2017):
    return R.top_week_demand(keyed(spark, tables_dir), year)


TOP_WEEK_DEMAND_SQL = with_current(YEAR_2017) + f"""
SELECT week_number, month_number, season, avg_demand FROM (
  SELECT {WEEK_NUMBER} AS week_number, {MONTH_NUMBER} AS month_number, season,
         avg(demand) AS avg_demand
  FROM yr GROUP BY 1, 2, 3)
WHERE avg_demand IS NOT NULL
ORDER BY avg_demand DESC, week_number ASC NULLS FIRST, month_number ASC NULLS FIRST,
         season ASC NULLS FIRST
LIMIT 1
"""


def demand_by_humidity(spark, tables_dir, year=2017):
    return R.demand_by_humidity(keyed(spark, tables_dir), year)


DEMAND_BY_HUMIDITY_SQL = with_current(YEAR_2017) + f"""
SELECT arg_min_null(humidity, id) AS humidity, humidity_category, avg(demand) AS avg_demand
FROM (SELECT *, {HUMIDITY_CATEGORY} AS humidity_category FROM yr)
GROUP BY humidity_category
"""


def peak_demand_time(spark, tables_dir, year=2017):
    return R.peak_demand_time(coded(spark, tables_dir), year)


PEAK_DEMAND_TIME_SQL = with_current(YEAR_2017) + """
SELECT ts FROM yr WHERE demand IS NOT NULL ORDER BY demand DESC, ts ASC LIMIT 1
"""

_CALENDAR = with_current(YEAR_2017) + """,
cd AS (SELECT dayname(ts) AS weekday_name, monthname(ts) AS month, season,
              avg(demand) AS avg_demand
       FROM yr GROUP BY 1, 2, 3)
"""


def calendar_demand(spark, tables_dir, year=2017):
    return R.calendar_demand(coded(spark, tables_dir), year)


CALENDAR_DEMAND_SQL = _CALENDAR + "SELECT * FROM cd"


def demand_extremes(spark, tables_dir, year=2017):
    return R.demand_extremes(coded(spark, tables_dir), year)


DEMAND_EXTREMES_SQL = _CALENDAR + """
SELECT * FROM cd
WHERE avg_demand = (SELECT max(avg_demand) FROM cd) OR avg_demand = (SELECT min(avg_demand) FROM cd)
"""


def best_weekday_hours(spark, tables_dir, year=2017):
    return R.best_weekday_hours(coded(spark, tables_dir), year)


def worst_weekday_hours(spark, tables_dir, year=2017):
    return R.worst_weekday_hours(coded(spark, tables_dir), year)


def _weekday_hours_sql(direction: str) -> str:
    return _CALENDAR + f""",
d AS (SELECT weekday_name FROM cd WHERE avg_demand IS NOT NULL
      ORDER BY avg_demand {direction}, weekday_name ASC NULLS FIRST, month ASC NULLS FIRST,
               season ASC NULLS FIRST LIMIT 1)
SELECT {HOUR_NUMBER} AS hour_number, dayname(ts) AS weekday_name, avg(demand) AS avg_demand
FROM yr WHERE dayname(ts) = (SELECT weekday_name FROM d)
GROUP BY 1, 2
"""


BEST_WEEKDAY_HOURS_SQL = _weekday_hours_sql("DESC")
WORST_WEEKDAY_HOURS_SQL = _weekday_hours_sql("ASC")


def temperature_frequency(spark, tables_dir, year=2017):
    return R.temperature_frequency(coded(spark, tables_dir), year)


TEMPERATURE_FREQUENCY_SQL = with_current(YEAR_2017) + f"""
SELECT {TEMP_CATEGORY} AS temp_category, count(*) AS count FROM yr GROUP BY 1
"""


def weather_frequency(spark, tables_dir, year=2017):
    return R.weather_frequency(coded(spark, tables_dir), year)


WEATHER_FREQUENCY_SQL = with_current(YEAR_2017) + f"""
SELECT {WEATHER_LABEL} AS weather, count(*) AS count FROM yr GROUP BY 1
"""


def monthly_windspeed(spark, tables_dir, year=2017):
    return R.monthly_windspeed(coded(spark, tables_dir), year)


MONTHLY_WINDSPEED_SQL = with_current(YEAR_2017) + f"""
SELECT {MONTH_NUMBER} AS month_number, avg(windspeed) AS average_windspeed,
       max(windspeed) AS highest_windspeed, min(windspeed) AS lowest_windspeed
FROM yr WHERE windspeed IS NOT NULL GROUP BY 1
"""


def monthly_humidity(spark, tables_dir, year=2017):
    return R.monthly_humidity(coded(spark, tables_dir), year)


MONTHLY_HUMIDITY_SQL = with_current(YEAR_2017) + f"""
SELECT {MONTH_NUMBER} AS month_number, avg(humidity) AS average_humidity,
       max(humidity) AS highest_humidity, min(humidity) AS lowest_humidity
FROM yr WHERE humidity IS NOT NULL GROUP BY 1
"""


def demand_by_temperature(spark, tables_dir, year=2017):
    return R.demand_by_temperature(coded(spark, tables_dir), year)


DEMAND_BY_TEMPERATURE_SQL = with_current(YEAR_2017) + f"""
SELECT temp_category, avg(demand) AS average_demand
FROM (SELECT *, {TEMP_CATEGORY} AS temp_category FROM yr)
WHERE temp_category IN ('Cold', 'Mild', 'Hot') GROUP BY 1
"""


def monthly_summary(spark, tables_dir, year=2017):
    return R.monthly_summary(coded(spark, tables_dir), year)


_SUMMARY_SELECT = f"""
arg_min_null({TEMP_CATEGORY}, id) AS temp_category,
arg_min_null({WEATHER_LABEL}, id) AS weather,
avg(humidity) AS average_humidity, max(humidity) AS highest_humidity,
min(humidity) AS lowest_humidity, avg(windspeed) AS average_windspeed,
max(windspeed) AS highest_windspeed, min(windspeed) AS lowest_windspeed,
avg(demand) AS average_demand
"""

MONTHLY_SUMMARY_SQL = with_current(YEAR_2017) + f"""
SELECT {_SUMMARY_SELECT}, monthname(ts) AS month FROM yr GROUP BY monthname(ts)
"""


def monthly_demand(spark, tables_dir, year=2017):
    return R.monthly_demand(coded(spark, tables_dir), year)


MONTHLY_DEMAND_SQL = with_current(YEAR_2017) + """
SELECT monthname(ts) AS month, avg(demand) AS average_demand FROM yr GROUP BY 1
"""


def peak_month_summary(spark, tables_dir, year=2017):
    return R.peak_month_summary(coded(spark, tables_dir), year)


PEAK_MONTH_SUMMARY_SQL = with_current(YEAR_2017) + f""",
ms AS (SELECT {_SUMMARY_SELECT}, monthname(ts) AS month FROM yr GROUP BY monthname(ts))
SELECT * FROM ms WHERE average_demand IS NOT NULL
ORDER BY average_demand DESC, month ASC LIMIT 1
"""


def yearly_monthly_summary(spark, tables_dir):
    return R.yearly_monthly_summary(coded(spark, tables_dir))


YEARLY_MONTHLY_SUMMARY_SQL = with_current() + f"""
SELECT CAST(year(ts) AS INTEGER) AS year, monthname(ts) AS month, {_SUMMARY_SELECT}
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def zone_calendar_demand(spark, tables_dir, year=2017):
    return R.zone_calendar_demand(current(spark, tables_dir), year)


ZONE_CALENDAR_DEMAND_SQL = with_current(YEAR_2017) + """
SELECT zone_id, dayname(ts) AS weekday_name, monthname(ts) AS month, season,
       count(*) AS readings, avg(demand) AS avg_demand
FROM yr GROUP BY 1, 2, 3, 4
"""


def station_hourly_profile(spark, tables_dir):
    return R.station_hourly_profile(current(spark, tables_dir))


STATION_HOURLY_PROFILE_SQL = with_current() + f"""
SELECT station_id, workingday, {HOUR_NUMBER} AS hour_number, count(*) AS readings,
       avg(demand) AS avg_demand
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

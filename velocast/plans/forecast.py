"""Weekly series and walk-forward forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.calendar import filter_year
from velocast.operators import timeseries as TS
from velocast.operators.versions import current_readings
from velocast.plans.analysis import cleaned
from velocast.plans.sql_parts import WEEK_END, YEAR_2017, with_current
from velocast.plans.tables import _COMPLETE
from velocast.session import cut_lineage, fresh_dir
from velocast.sources.sinks import publish, read_published
from velocast.sources.tables import demand_hours


def weekly_temp(spark: SparkSession, tables_dir: str, year: int = 2017) -> DataFrame:
    return TS.resample_weekly(filter_year(cleaned(spark, tables_dir), year), "ts", "temp")


def weekly_temp_resample(spark, tables_dir, year=2017):
    """Mean temperature per Monday-to-Sunday week of the year, labelled by its Sunday."""
    return weekly_temp(spark, tables_dir, year).orderBy("week_end")


WEEKLY_TEMP_RESAMPLE_SQL = with_current(YEAR_2017) + f"""
SELECT {WEEK_END} AS week_end, avg(temp) AS temp FROM yr WHERE {_COMPLETE} GROUP BY 1
"""


def weekly_train_test_split(spark, tables_dir, year=2017):
    """The weekly temperature series with its first 70 percent of weeks as 'train'."""
    return TS.chronological_split(weekly_temp(spark, tables_dir, year)).orderBy("week_end")


WEEKLY_TRAIN_TEST_SPLIT_SQL = with_current(YEAR_2017) + f""",
w AS (SELECT {WEEK_END} AS week_end, avg(temp) AS temp FROM yr WHERE {_COMPLETE} GROUP BY 1)
SELECT week_end, temp,
       CASE WHEN row_number() OVER (ORDER BY week_end) <= floor(CAST(count(*) OVER () AS DOUBLE) * 0.7)
            THEN 'train' ELSE 'test' END AS split
FROM w
"""


def ma1_walk_forward(spark, tables_dir, year=2017):
    """Walk-forward one-week-ahead MA(1) forecasts of weekly temperature over the test weeks."""
    split = TS.chronological_split(weekly_temp(spark, tables_dir, year))
    return TS.walk_forward_forecast(split, "temp").orderBy("week_end")


def forecast_rmse(spark, tables_dir, year=2017):
    """Test weeks, forecasts made and RMSE of the walk-forward weekly temperature forecasts."""
    return TS.forecast_error(ma1_walk_forward(spark, tables_dir, year))


def weekly_demand(current: DataFrame, key: str) -> DataFrame:
    """Weekly mean demand and reading count of each series that ``key`` names."""
    rows = current.where(F.col("ts").isNotNull() & F.col("demand").isNotNull())
    return TS.resample_weekly(rows, "ts", "demand", by=[key], count="readings").withColumnRenamed(
        "demand", "avg_demand"
    )


def station_weekly_demand(spark, tables_dir):
    """Weekly mean demand and reading count per station, weeks labelled by their Sunday."""
    out = weekly_demand(current_readings(demand_hours(spark, tables_dir)), "station_id")
    return out.select("station_id", "week_end", "readings", "avg_demand").orderBy("station_id", "week_end")


STATION_WEEKLY_DEMAND_SQL = with_current() + f"""
SELECT station_id, {WEEK_END} AS week_end, count(*) AS readings, avg(demand) AS avg_demand
FROM cur WHERE ts IS NOT NULL AND demand IS NOT NULL GROUP BY 1, 2
"""


def backtest(weekly: DataFrame, key: str, forecasts_dir: str) -> DataFrame:
    """Backtest the weekly demand of every series; per-week forecasts are published to ``forecasts_dir``."""
    weekly = cut_lineage(weekly)  # read for the forecasts and again for the number of weeks
    split = TS.chronological_split(weekly, "week_end", 0.7, by=[key])
    publish(TS.walk_forward_forecast(split, "avg_demand", by=[key]), forecasts_dir)
    errors = TS.forecast_error(read_published(weekly.sparkSession, forecasts_dir), by=[key])
    weeks = weekly.groupBy(key).agg(F.count(F.lit(1)).alias("weeks"))
    out = weeks.join(errors, key, "left").select(
        key, "weeks",
        F.coalesce("test_weeks", F.lit(0)).cast("long").alias("test_weeks"),
        F.coalesce("forecasts", F.lit(0)).cast("long").alias("forecasts"),
        "rmse",
    )
    return out.orderBy(key)


def station_ma1_backtest(spark, tables_dir, forecasts_dir=None):
    """Per station: weeks, test weeks, forecasts made and RMSE of walk-forward MA(1) forecasts."""
    weekly = weekly_demand(current_readings(demand_hours(spark, tables_dir)), "station_id")
    return backtest(weekly, "station_id", forecasts_dir or fresh_dir(spark, "station_ma1_forecasts"))


def zone_weekly_ma1_backtest(spark, tables_dir, forecasts_dir=None):
    """Per zone: how well walk-forward MA(1) forecasts predict its weekly demand."""
    weekly = weekly_demand(current_readings(demand_hours(spark, tables_dir)), "zone_id")
    return backtest(weekly, "zone_id", forecasts_dir or fresh_dir(spark, "zone_ma1_forecasts"))

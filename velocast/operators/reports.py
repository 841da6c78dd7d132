"""Calendar and weather reports over normalised readings.

Reports over the keyed layout take one table with the columns they name, from
``keyed_readings`` or joined from stored ``keyed_tables``; reports over the coded layout take the dict of ``coded_tables`` (only its ``fact``
and ``lookup`` are read). Year reports keep rows with ``ts`` in the year;
measures are averaged over their non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions.categories import TEMP_CATEGORIES, decoded_weather
from velocast.operators.relational import group_representative, rows_at_extreme, top_k

CALENDAR_KEYS = ["weekday_name", "month", "season"]


# ---------------------------------------------------------------- keyed reports

def coldest_moments(readings: DataFrame) -> DataFrame:
    """ts and demand of every reading at the lowest temperature of all years; ties kept."""
    return rows_at_extreme(readings.select("ts", "temp", "demand"), "temp", "min").select("ts", "demand")


def workingday_conditions(readings: DataFrame, year: int = 2017) -> DataFrame:
    """Mean, maximum and minimum windspeed and humidity per workingday value."""
    return cal.filter_year(readings, year).groupBy("workingday").agg(
        F.avg("windspeed").alias("avg_windspeed"),
        F.max("windspeed").alias("max_windspeed"),
        F.min("windspeed").alias("min_windspeed"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.min("humidity").alias("min_humidity"),
    )


def top_week_demand(readings: DataFrame, year: int = 2017) -> DataFrame:
    """The (week number, month, season) with the highest mean demand; one row."""
    groups = cal.filter_year(readings, year).groupBy("week_number", "month_number", "season").agg(
        F.avg("demand").alias("avg_demand")
    )
    return top_k(
        groups.where(F.col("avg_demand").isNotNull()),
        [F.col("avg_demand").desc(), F.col("week_number").asc_nulls_first(),
         F.col("month_number").asc_nulls_first(), F.col("season").asc_nulls_first()],
        1,
    )


def demand_by_humidity(readings: DataFrame, year: int = 2017) -> DataFrame:
    """Mean demand per humidity category with the humidity of its smallest-id row."""
    out = cal.filter_year(readings, year).groupBy("humidity_category").agg(
        F.avg("demand").alias("avg_demand"),
        F.min_by("humidity", "id").alias("humidity"),
    )
    return out.select("humidity", "humidity_category", "avg_demand").orderBy(
        F.col("avg_demand").desc_nulls_last(), F.col("humidity_category").asc_nulls_first()
    )


# ---------------------------------------------------------------- coded reports

def _year_fact(t: dict[str, DataFrame], year: int) -> DataFrame:
    return cal.filter_year(t["fact"], year)


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday_name", cal.weekday_name("ts")).withColumn("month", cal.month_name("ts"))


def peak_demand_time(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Earliest ts among the year's readings with the highest demand; at most one row."""
    fact = _year_fact(t, year).where(F.col("demand").isNotNull())
    return top_k(fact, [F.col("demand").desc(), F.col("ts").asc()], 1).select("ts")


def calendar_demand(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Mean demand per (weekday name, month name, season), highest first."""
    fact = _with_calendar(_year_fact(t, year))
    out = fact.groupBy(*CALENDAR_KEYS).agg(F.avg("demand").alias("avg_demand"))
    return out.orderBy(F.col("avg_demand").desc_nulls_last(), *[F.col(k).asc() for k in CALENDAR_KEYS])


def demand_extremes(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Calendar groups at the highest or the lowest mean demand; ties kept.

    The extremes are taken over the calendar aggregate, which has at most
    7 x 12 x (distinct seasons) rows, so its unpartitioned window is small.
    """
    cd = calendar_demand(t, year).where(F.col("avg_demand").isNotNull())
    whole = Window.partitionBy()
    marked = cd.withColumn("_hi", F.max("avg_demand").over(whole)).withColumn(
        "_lo", F.min("avg_demand").over(whole)
    )
    out = marked.where((F.col("avg_demand") == F.col("_hi")) | (F.col("avg_demand") == F.col("_lo")))
    return out.select(*CALENDAR_KEYS, "avg_demand").orderBy(
        F.col("avg_demand").desc(), *[F.col(k).asc_nulls_first() for k in CALENDAR_KEYS]
    )


def _weekday_hours(t: dict[str, DataFrame], year: int, best: bool) -> DataFrame:
    """Hourly means on the weekday of the best or worst calendar group.

    Sums and counts per calendar group and hour are taken in one pass; both the
    winning group and the hourly means follow from these few rows.
    """
    parts = _with_calendar(_year_fact(t, year)).groupBy(
        *CALENDAR_KEYS, cal.hour_number("ts").alias("hour_number")
    ).agg(F.sum("demand").alias("total"), F.count("demand").alias("n"))
    group = Window.partitionBy(*CALENDAR_KEYS)
    mean = F.try_divide(F.sum("total").over(group), F.sum("n").over(group))
    ranked = parts.withColumn("_rank", -mean if best else mean)
    first = F.min(F.when(F.col("_rank").isNotNull(), F.struct("_rank", *CALENDAR_KEYS))).over(Window.partitionBy())
    rows = ranked.withColumn("_first", first).where(F.col("weekday_name") == F.col("_first.weekday_name"))
    out = rows.groupBy("hour_number", "weekday_name").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_demand")
    )
    return out.orderBy(F.col("avg_demand").desc_nulls_last(), F.col("hour_number"))


def best_weekday_hours(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Mean demand per hour on the weekday of the top calendar group, whole year."""
    return _weekday_hours(t, year, best=True)


def worst_weekday_hours(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Mean demand per hour on the weekday of the bottom calendar group, whole year."""
    return _weekday_hours(t, year, best=False)


def temperature_frequency(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Readings per felt-temperature category, '' and null included, most first."""
    out = _year_fact(t, year).groupBy("temp_category").count()
    return out.orderBy(F.col("count").desc(), F.col("temp_category").asc_nulls_first())


def decode_weather(fact: DataFrame) -> DataFrame:
    """Add the ``weather`` label of each ``weather_code``; the empty code has none."""
    return fact.withColumn("weather", decoded_weather("weather_code"))


def weather_frequency(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Readings per decoded weather label, unknown labels together under null."""
    decoded = decode_weather(_year_fact(t, year))
    out = decoded.groupBy("weather").count()
    return out.orderBy(F.col("count").desc(), F.col("weather").asc_nulls_first())


def _monthly_measure(t: dict[str, DataFrame], year: int, measure: str) -> DataFrame:
    fact = _year_fact(t, year).where(F.col(measure).isNotNull())
    out = fact.groupBy(cal.month_number("ts").alias("month_number")).agg(
        F.avg(measure).alias(f"average_{measure}"),
        F.max(measure).alias(f"highest_{measure}"),
        F.min(measure).alias(f"lowest_{measure}"),
    )
    return out.orderBy("month_number")


def monthly_windspeed(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    return _monthly_measure(t, year, "windspeed")


def monthly_humidity(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    return _monthly_measure(t, year, "humidity")


def demand_by_temperature(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Mean demand per named felt-temperature category (boundary and null left out)."""
    fact = _year_fact(t, year).where(F.col("temp_category").isin(*TEMP_CATEGORIES))
    out = fact.groupBy("temp_category").agg(F.avg("demand").alias("average_demand"))
    return out.orderBy(F.col("average_demand").desc_nulls_last(), "temp_category")


SUMMARY_COLUMNS = [
    "temp_category", "weather", "average_humidity", "highest_humidity", "lowest_humidity",
    "average_windspeed", "highest_windspeed", "lowest_windspeed", "average_demand", "month",
]


def _summary_aggs():
    return [
        F.avg("humidity").alias("average_humidity"),
        F.max("humidity").alias("highest_humidity"),
        F.min("humidity").alias("lowest_humidity"),
        F.avg("windspeed").alias("average_windspeed"),
        F.max("windspeed").alias("highest_windspeed"),
        F.min("windspeed").alias("lowest_windspeed"),
        F.avg("demand").alias("average_demand"),
        group_representative(["temp_category", "weather"], "id").alias("_sample"),
    ]


def monthly_summary(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Per month name: humidity, windspeed and demand statistics and one sample row's categories."""
    decoded = decode_weather(_year_fact(t, year))
    out = decoded.groupBy(cal.month_name("ts").alias("month")).agg(*_summary_aggs())
    out = out.select(
        F.col("_sample.temp_category").alias("temp_category"),
        F.col("_sample.weather").alias("weather"),
        *SUMMARY_COLUMNS[2:],
    )
    return out.orderBy(F.col("average_demand").desc_nulls_last(), "month")


def monthly_demand(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """Mean demand per month name, highest first."""
    out = _year_fact(t, year).groupBy(cal.month_name("ts").alias("month")).agg(
        F.avg("demand").alias("average_demand")
    )
    return out.orderBy(F.col("average_demand").desc_nulls_last(), "month")


def peak_month_summary(t: dict[str, DataFrame], year: int = 2017) -> DataFrame:
    """The monthly summary row of the month with the highest mean demand.

    The summary already holds that mean, so its first row by demand is taken.
    """
    summary = monthly_summary(t, year).where(F.col("average_demand").isNotNull())
    order = [F.col("average_demand").desc(), F.col("month").asc()]
    return top_k(summary, order, 1).select(*SUMMARY_COLUMNS)


def yearly_monthly_summary(t: dict[str, DataFrame]) -> DataFrame:
    """The monthly summary of every year at once, keyed by (year, month)."""
    fact = t["fact"].where(F.col("ts").isNotNull())
    decoded = decode_weather(fact)
    out = decoded.groupBy(F.year("ts").alias("year"), cal.month_name("ts").alias("month")).agg(
        *_summary_aggs()
    )
    return out.select(
        "year", "month",
        F.col("_sample.temp_category").alias("temp_category"),
        F.col("_sample.weather").alias("weather"),
        *SUMMARY_COLUMNS[2:-1],
    ).orderBy("year", "month")


# ---------------------------------------------------------------- many-series reports

def zone_calendar_demand(current: DataFrame, year: int = 2017) -> DataFrame:
    """Mean demand per zone, weekday name, month name and season, all zones at once.

    A plain grouped aggregate: partial aggregation on the map side keeps the
    busiest zone from concentrating rows in one task.
    """
    rows = _with_calendar(cal.filter_year(current.select("zone_id", "ts", "season", "demand"), year))
    out = rows.groupBy("zone_id", *CALENDAR_KEYS).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("demand").alias("avg_demand")
    )
    return out.orderBy("zone_id", F.col("avg_demand").desc_nulls_last(), *CALENDAR_KEYS)


def station_hourly_profile(current: DataFrame) -> DataFrame:
    """Mean demand per station, workingday value and hour of day over all years."""
    rows = current.where(F.col("ts").isNotNull())
    out = rows.groupBy(
        "station_id", "workingday", cal.hour_number("ts").alias("hour_number")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("demand").alias("avg_demand"))
    return out.orderBy("station_id", "workingday", "hour_number")

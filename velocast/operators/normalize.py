"""Normalised layouts of the current readings.

Two layouts are supported:

* keyed: four tables sharing the reading ``id`` (fact, weather, holiday,
  time), with a humidity category, yes/no codes and calendar parts. They
  are 1:1 on ``id`` and rejoin to the input.
* coded: a wide fact table that keeps a felt-temperature category and a
  weather code instead of the raw values, side tables holding the raw
  values, and a lookup of distinct (weather, code) pairs.

Every table is one projection of the same input, so building them needs no
shuffle beyond the one that selects current versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions.categories import flag_code, humidity_category, temp_category, weather_code

KEYED_FACT = ["id", "demand"]
KEYED_WEATHER = ["id", "weather", "temp", "temp_feel", "humidity", "windspeed", "humidity_category"]
KEYED_HOLIDAY = ["id", "holiday", "workingday", "holiday_code", "workingday_code"]
KEYED_TIME = ["id", "ts", "hour", "week_number", "month_number", "season"]
KEYED_JOINED = [
    "id", "ts", "season", "weather", "temp", "temp_feel", "humidity", "windspeed",
    "humidity_category", "holiday", "workingday", "holiday_code", "workingday_code",
    "hour", "week_number", "month_number", "demand",
]

CODED_FACT = [
    "id", "ts", "season", "holiday", "workingday", "humidity", "windspeed", "demand",
    "temp_category", "weather_code",
]
CODED_TEMPERATURE = ["temp", "temp_feel", "temp_category"]
CODED_WEATHER = ["weather", "weather_code"]
CODED_TIME = ["ts", "hour_number", "weekday_number", "month_number"]


def keyed_readings(current: DataFrame) -> DataFrame:
    """Current readings with all columns of the keyed tables, in one table."""
    return current.select(
        "id", "ts", "season", "holiday", "workingday", "weather",
        "temp", "temp_feel", "humidity", "windspeed", "demand",
        humidity_category("humidity").alias("humidity_category"),
        flag_code("holiday").alias("holiday_code"),
        flag_code("workingday").alias("workingday_code"),
        F.hour("ts").alias("hour"),
        cal.monday_week("ts").alias("week_number"),
        cal.month_number("ts").alias("month_number"),
    )


def keyed_tables(current: DataFrame) -> dict[str, DataFrame]:
    """Split current readings into the id-keyed fact, weather, holiday and time tables."""
    wide = keyed_readings(current)
    return {
        "fact": wide.select(*KEYED_FACT),
        "weather": wide.select(*KEYED_WEATHER),
        "holiday": wide.select(*KEYED_HOLIDAY),
        "time": wide.select(*KEYED_TIME),
    }


def join_on_key(tables: list[DataFrame], key: str = "id") -> DataFrame:
    """Inner 1:1 equi-join of tables on ``key``.

    All sides are fact-sized, so no side is broadcast; sides that share the
    key's hash partitioning join without another shuffle.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, on=key, how="inner")
    return out


def rejoin_keyed(t: dict[str, DataFrame]) -> DataFrame:
    """The four keyed tables joined back into one row per id."""
    joined = join_on_key([t["time"], t["weather"], t["holiday"], t["fact"]])
    return joined.select(*KEYED_JOINED)


def coded_tables(current: DataFrame) -> dict[str, DataFrame]:
    """Coded fact table, its temperature, weather and time side tables, and the lookup."""
    wide = current.select(
        "id", "ts", "season", "holiday", "workingday", "weather",
        "temp", "temp_feel", "humidity", "windspeed", "demand",
        temp_category("temp_feel").alias("temp_category"),
        weather_code("weather").alias("weather_code"),
    )
    time = wide.select(
        "ts",
        cal.hour_number("ts").alias("hour_number"),
        cal.weekday_number("ts").alias("weekday_number"),
        cal.month_number("ts").alias("month_number"),
    )
    return {
        "fact": wide.select(*CODED_FACT),
        "temperature": wide.select(*CODED_TEMPERATURE),
        "weather": wide.select(*CODED_WEATHER),
        "time": time,
        "lookup": weather_lookup(wide),
    }


def weather_lookup(coded: DataFrame) -> DataFrame:
    """Distinct (weather, weather_code) pairs with a non-empty code.

    Codes are given only to the four exact labels, so the lookup has at
    most four rows whatever the data size.
    """
    return coded.where(F.col("weather_code") != "").select("weather", "weather_code").distinct()

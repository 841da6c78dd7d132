"""Access to the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``demand_hours`` (hourly readings, one row per version of a reading),
``feed_lines`` (raw uploaded CSV lines), ``stations`` and ``zones``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven fields of one reading, in the order of an uploaded CSV record.
RECORD_COLUMNS = [
    "id", "ts", "season", "holiday", "workingday", "weather",
    "temp", "temp_feel", "humidity", "windspeed", "demand",
]
TEXT_COLUMNS = ["season", "holiday", "workingday", "weather"]
MEASURE_COLUMNS = ["temp", "temp_feel", "humidity", "windspeed", "demand"]

# Columns of the hourly table: the record plus where and when it was recorded.
HOURS_COLUMNS = RECORD_COLUMNS + ["station_id", "zone_id", "recorded_at"]

RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURE_COLUMNS]
)

HOURS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("station_id", T.LongType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def demand_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "demand_hours")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")

"""Upkeep of the stored monthly summary: only months whose readings changed are computed and written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.calendar import month_name
from velocast.operators.joins import join_small
from velocast.operators.normalize import coded_tables
from velocast.operators.reports import yearly_monthly_summary
from velocast.session import stored
from velocast.sources.sinks import current_version, publish, read_newest

MONTH = ["year", "month"]
# What the summary of a month depends on.
_USED = ["id", "ts", "weather", "temp_feel", "humidity", "windspeed", "demand"]


def month_states(readings: DataFrame) -> DataFrame:
    """Per year and month of ``ts``, a ``state`` that differs once readings were added, removed or corrected.

    It doesn't depend on the order of the rows.
    """
    row = F.xxhash64(*_USED, F.array(*(F.col(c).isNull() for c in _USED))).cast("decimal(38,0)")
    return readings.where("ts is not null").groupBy(F.year("ts").alias("year"), month_name("ts").alias("month")).agg(
        F.concat_ws(":", F.count("*"), F.sum(row)).alias("state"))


def refresh_monthly_summary(readings: DataFrame, base: str) -> None:
    """Bring the summary at ``base`` up to date with ``readings``, which have one row per id.

    Months are compared by the state that was stored with them, so a refresh after a stop finds
    what is still to do. Nothing is written if no month changed; a month that lost all readings is
    written without a state.
    """
    spark = readings.sparkSession
    stale = month_states(readings)
    if current_version(spark, base) is not None:
        held = read_newest(spark, base, MONTH).select(*MONTH, F.col("state").alias("held"))
        stale = stale.join(held, MONTH, "full").where(~F.col("state").eqNullSafe(F.col("held"))).drop("held")
    stale = stored(stale, "stale_months")
    if current_version(spark, base) is not None and stale.isEmpty():
        return
    dated = readings.withColumn("year", F.year("ts")).withColumn("month", month_name("ts"))
    changed = join_small(dated, stale.select(*MONTH), MONTH, "left_semi").select(*readings.columns)
    publish(stale.join(yearly_monthly_summary(coded_tables(changed)), MONTH, "left"), base)


def stored_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """The summary of every month that has readings, as last refreshed."""
    return read_newest(spark, base, MONTH).where("state is not null").drop("state")

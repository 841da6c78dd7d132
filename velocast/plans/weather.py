"""Filling gaps in the weather measurements from what the same zone measured around that hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.calendar import hour_count
from velocast.operators.versions import current_readings
from velocast.plans.sql_parts import with_current
from velocast.session import fresh_dir, stored
from velocast.sources.sinks import publish, read_published
from velocast.sources.tables import RECORD_COLUMNS, demand_hours

# Weather measures, each with the value that its sensor gives when it fails.
FAULTS = {"temp": -99.0, "temp_feel": None, "humidity": 0.0, "windspeed": None}


def measured(name: str) -> Column:
    """The value of a measure, null if it is missing, not finite or a sensor's fault value."""
    value = F.col(name)
    sound = ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(sound if FAULTS[name] is None else sound & (value != FAULTS[name]), value)


def zone_values(readings: DataFrame) -> DataFrame:
    """Per ``zone_id`` and ``hour``, each measure's mean or, without one, the point between its neighbours in time.

    The line runs between the nearest earlier and later hours that have a mean; without one of them the value is
    null. Only the means, one row for each zone and hour, are put in order.
    """
    hourly = readings.where("hour is not null").groupBy("zone_id", "hour").agg(*(F.avg(measured(m)).alias(m) for m in FAULTS))
    # Both frames grow row by row; one that reaches to the end would be summed up anew for each row.
    before, after = (Window.partitionBy("zone_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.col("hour").asc(), F.col("hour").desc()))

    def between(name: str) -> Column:
        point = F.when(F.col(name).isNotNull(), F.struct("hour", name))
        early, late = F.last(point, ignorenulls=True).over(before), F.last(point, ignorenulls=True).over(after)
        share = (F.col("hour") - early["hour"]) / (late["hour"] - early["hour"])
        return F.coalesce(F.col(name), early[name] + (late[name] - early[name]) * share)

    return hourly.select("zone_id", "hour", *(between(m).alias(f"zone_{m}") for m in FAULTS))


def fill_weather(readings: DataFrame) -> DataFrame:
    """Readings whose missing measures hold their zone's value, and in ``filled`` the names of the measures that got one."""
    dated = readings.withColumn("hour", hour_count("ts"))
    rows = dated.join(zone_values(dated), ["zone_id", "hour"], "left")
    got = F.array_compact(F.array(*(F.when(measured(m).isNull() & F.col(f"zone_{m}").isNotNull(), m) for m in FAULTS)))
    new = {m: F.coalesce(measured(m), F.col(f"zone_{m}")).alias(m) for m in FAULTS}
    return rows.select(*(new.get(c, F.col(c)) for c in RECORD_COLUMNS), got.alias("filled"))


def weather_gap_fill(spark, tables_dir, out_dir=None):
    """Store the current readings with gaps in their weather filled, and return them."""
    out = out_dir or fresh_dir(spark, "weather_gap_fill")
    current = stored(current_readings(demand_hours(spark, tables_dir)).select(*RECORD_COLUMNS, "zone_id"), "current_readings")
    publish(fill_weather(current), out)
    return read_published(spark, out)


def _measured_sql(name: str) -> str:
    fault = "" if FAULTS[name] is None else f" AND {name} <> {FAULTS[name]}"
    return (f"SELECT id, zone_id, epoch(date_trunc('hour', ts)) / 3600 AS h, '{name}' AS m, "
            f"CASE WHEN isfinite({name}){fault} THEN {name} END AS v FROM cur")


WEATHER_GAP_FILL_SQL = with_current() + f""",
l AS ({" UNION ALL ".join(map(_measured_sql, FAULTS))}),
z AS (SELECT zone_id, m, h, avg(v) AS v FROM l WHERE v IS NOT NULL AND h IS NOT NULL GROUP BY ALL),
n AS (SELECT l.id, l.m, l.v IS NULL AS missing,
             coalesce(l.v, same.v, early.v + (late.v - early.v) * (l.h - early.h) / (late.h - early.h)) AS v
      FROM l LEFT JOIN z same ON l.zone_id = same.zone_id AND l.m = same.m AND l.h = same.h
      ASOF LEFT JOIN z early ON l.zone_id = early.zone_id AND l.m = early.m AND l.h > early.h
      ASOF LEFT JOIN z late ON l.zone_id = late.zone_id AND l.m = late.m AND l.h < late.h),
w AS (SELECT id, {", ".join(f"max(v) FILTER (m = '{m}') AS {m}" for m in FAULTS)},
             [{", ".join(f"max(m) FILTER (m = '{m}' AND missing AND v IS NOT NULL)" for m in FAULTS)}] AS got
      FROM n GROUP BY id)
SELECT {", ".join(("w." if c in FAULTS else "cur.") + c for c in RECORD_COLUMNS)},
       list_filter(got, lambda x: x IS NOT NULL) AS filled
FROM cur JOIN w USING (id)
"""

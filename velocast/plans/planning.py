"""Reports for planning stations and for dashboards by city."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from velocast.functions.calendar import hour_count, hour_number, hour_start
from velocast.operators.versions import current_readings
from velocast.plans.sql_parts import HOUR_NUMBER, with_current
from velocast.session import stored
from velocast.sources.tables import demand_hours, stations, zones


def station_capacity_utilisation(spark, tables_dir):
    """Mean rentals per parking bay for each station and hour of the day, over all years.

    Readings are averaged before the join, which then has 24 rows a station at most.
    """
    rows = current_readings(demand_hours(spark, tables_dir)).where("ts is not null and demand is not null")
    hourly = rows.groupBy("station_id", hour_number("ts").alias("hour_number")).agg(
        F.count("*").alias("readings"), F.avg(F.exp("demand") - 1).alias("avg_rentals"))
    bays = stations(spark, tables_dir).select("station_id", "capacity")
    return hourly.join(bays, "station_id", "left").select(
        "station_id", "hour_number", "capacity", "readings", "avg_rentals",
        F.when(F.col("capacity") > 0, F.col("avg_rentals") / F.col("capacity")).alias("rentals_per_bay"),
    ).orderBy("station_id", "hour_number")


STATION_CAPACITY_UTILISATION_SQL = with_current() + f"""
SELECT h.*, CASE WHEN capacity > 0 THEN avg_rentals / capacity END AS rentals_per_bay
FROM (SELECT station_id, {HOUR_NUMBER} AS hour_number, any_value(s.capacity) AS capacity, count(*) AS readings,
             avg(exp(demand) - 1) AS avg_rentals
      FROM cur LEFT JOIN stations s USING (station_id)
      WHERE ts IS NOT NULL AND demand IS NOT NULL GROUP BY 1, 2) h
"""


def city_demand_rollup(spark, tables_dir):
    """Demand by city, zone, year and month with subtotals; ``level`` counts the columns that a row groups by."""
    cities = zones(spark, tables_dir).select("zone_id", "city")
    rows = current_readings(demand_hours(spark, tables_dir)).where("ts is not null").join(cities, "zone_id", "left")
    keys = ["city", "zone_id", "year", "month"]
    rows = rows.select("city", "zone_id", F.year("ts").alias("year"), F.month("ts").alias("month"), "station_id", "demand")
    left_out = sum((F.grouping(k).cast("int") for k in keys), F.lit(0))
    return rows.rollup(*keys).agg(
        (F.lit(len(keys)) - left_out).cast("int").alias("level"), F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"), F.avg("demand").alias("avg_demand"),
        F.max("demand").alias("max_demand"),
    ).where("readings > 0").select("level", *keys, "readings", "stations", "avg_demand", "max_demand").orderBy("level", *keys)


CITY_DEMAND_ROLLUP_SQL = with_current() + """
SELECT 4 - (grouping(z.city) + grouping(c.zone_id) + grouping(year(ts)) + grouping(month(ts))) AS level, z.city,
       c.zone_id, year(ts) AS year, month(ts) AS month, count(*) AS readings,
       count(DISTINCT station_id) AS stations, avg(demand) AS avg_demand, max(demand) AS max_demand
FROM cur c LEFT JOIN zones z ON c.zone_id = z.zone_id WHERE ts IS NOT NULL
GROUP BY ROLLUP (z.city, c.zone_id, year(ts), month(ts))
"""


def station_outages(spark, tables_dir, min_hours: int = 24):
    """Periods of at least ``min_hours`` hours in which a station delivered no reading, also those that still last.

    They lie between the station's first reported hour and the last hour that any station reported. Only
    the distinct hours of a station are put in order.
    """
    rows = current_readings(demand_hours(spark, tables_dir)).where("ts is not null")
    hours = stored(rows.select("station_id", hour_count("ts").alias("hour")).distinct(), "reported_hours")
    last = hours.agg(F.max("hour")).first()[0]
    following = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    gaps = hours.withColumn("following", following).withColumn(
        "missing_hours", (F.coalesce("following", F.lit(last) + 1) - F.col("hour") - 1).cast("long"))
    closed = stations(spark, tables_dir).select("station_id", "closed_on")
    return gaps.where((F.col("missing_hours") > 0) & (F.col("missing_hours") >= min_hours)).join(closed, "station_id", "left").select(
        "station_id", hour_start(F.col("hour") + 1).alias("first_missing"),
        hour_start((F.col("hour") + F.col("missing_hours")).cast("int")).alias("last_missing"), "missing_hours",
        F.col("following").isNull().alias("ongoing"), "closed_on").orderBy("station_id", "first_missing")


STATION_OUTAGES_SQL = with_current() + """,
h AS (SELECT DISTINCT station_id, date_trunc('hour', ts) AS hour FROM cur WHERE ts IS NOT NULL),
every AS (SELECT station_id, unnest(generate_series(min(hour), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour
          FROM h GROUP BY station_id),
missing AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY station_id ORDER BY hour) AS run
            FROM every ANTI JOIN h USING (station_id, hour))
SELECT station_id, min(hour) AS first_missing, max(hour) AS last_missing, count(*) AS missing_hours,
       max(hour) = (SELECT max(hour) FROM h) AS ongoing, any_value(closed_on) AS closed_on
FROM missing LEFT JOIN stations USING (station_id) GROUP BY station_id, run HAVING count(*) >= 24
"""

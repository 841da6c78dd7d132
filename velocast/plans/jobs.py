"""Multi-step jobs: normalised table builds, report runs, the export and the analysis run.

Every job writes its tables below one output folder (by default a fresh
folder under the shared ``spark.checkpoint.dir``) as published tables, so a
rerun after a stop never reads a half-written table.
"""

from __future__ import annotations

import hashlib

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.calendar import filter_year
from velocast.operators import reports as R
from velocast.operators import significance as S
from velocast.operators.cleaning import clean_complete_rows, cleaning_report
from velocast.operators.models import (
    boosted_classifier, compare_classifiers, compare_regressors, forest_classifier, forest_regressor,
    kernel_svm_classifier, kmeans_elbow,
)
from velocast.operators.normalize import CODED_FACT, KEYED_JOINED, coded_tables, join_on_key, keyed_tables
from velocast.operators.sampling import sampled_backups
from velocast.operators.timeseries import chronological_split, forecast_error, resample_weekly, walk_forward_forecast
from velocast.operators.versions import current_readings
from velocast.plans.sql_parts import HUMIDITY_CATEGORY, MONTH_NUMBER, TEMP_CATEGORY, WEEK_NUMBER, with_current
from velocast.session import cut_lineage, fresh_dir, job_dir, stored
from velocast.sources.sinks import publish, publish_bucketed, read_published
from velocast.sources.tables import HOURS_SCHEMA, demand_hours

log = logging.getLogger(__name__)

# Column sets of the two independent half-size backups of the keyed build.
BACKUP_COLUMNS = [
    ["id", "ts", "season", "weather", "temp", "humidity"],
    ["id", "holiday", "workingday", "temp_feel", "windspeed", "demand"],
]


def build_keyed(current: DataFrame, out_dir: str, seed: int = 0) -> dict[str, DataFrame]:
    """Write the two sampled backups and the four keyed tables; return the written tables.

    The readings are dealt into buckets of their id once. All tables keep these buckets, so they rejoin without a shuffle.
    """
    cur = publish_bucketed(current, f"{out_dir}/current", "id")
    for i, backup in enumerate(sampled_backups(cur, "id", BACKUP_COLUMNS, seed)):
        publish(backup, f"{out_dir}/backup_{i + 1}")
    tables = keyed_tables(cur)
    years = {"time": ["year"]}
    tables["time"] = tables["time"].withColumn("year", F.year("ts"))
    return {name: publish_bucketed(df, f"{out_dir}/{name}", "id", years.get(name, ()), dealt=True) for name, df in tables.items()}


def keyed_tables_build(spark, tables_dir, out_dir=None):
    """Keyed fact, weather, holiday and time tables of the current readings, rejoined on id."""
    out = out_dir or fresh_dir(spark, "keyed_tables")
    t = build_keyed(current_readings(demand_hours(spark, tables_dir)), out)
    return join_on_key([t["time"].drop("year"), t["weather"], t["holiday"], t["fact"]]).select(*KEYED_JOINED)


def build_coded(hours: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Back up the input, then write the temperature, weather, time, lookup and fact tables."""
    spark = hours.sparkSession
    publish(hours, f"{out_dir}/backup")
    cur = stored(current_readings(read_published(spark, f"{out_dir}/backup")), "current_readings")
    tables = coded_tables(cur)
    for name in ["temperature", "weather", "time", "lookup"]:
        publish(tables[name], f"{out_dir}/{name}")
    # The fact table is stored by year, so year reports read one year's folders.
    publish(tables["fact"].withColumn("year", F.year("ts")), f"{out_dir}/fact", partition_by=["year"])
    return {name: read_published(spark, f"{out_dir}/{name}") for name in tables}


def coded_tables_build(spark, tables_dir, out_dir=None):
    """The coded fact table (temperature category and weather code) after writing all coded tables."""
    out = out_dir or fresh_dir(spark, "coded_tables")
    return build_coded(demand_hours(spark, tables_dir), out)["fact"].select(*CODED_FACT)


def _store_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    rows = []
    for name, df in reports.items():
        publish(df, f"{out_dir}/{name}")
        rows.append((name, read_published(spark, f"{out_dir}/{name}").count(), f"{out_dir}/{name}"))
    return spark.createDataFrame(rows, "report string, rows long, location string")


def keyed_reports_job(spark, tables_dir, year=2017, out_dir=None):
    """Build the keyed tables, then run and store the four keyed reports for the year."""
    out = out_dir or fresh_dir(spark, "keyed_reports")
    t = build_keyed(current_readings(demand_hours(spark, tables_dir)), f"{out}/tables")
    reports = {
        "coldest_moments": R.coldest_moments(join_on_key([t["weather"], t["time"], t["fact"]])),
        "workingday_conditions": R.workingday_conditions(join_on_key([t["time"], t["holiday"], t["weather"]]), year),
        "top_week_demand": R.top_week_demand(join_on_key([t["time"], t["fact"]]), year),
        "demand_by_humidity": R.demand_by_humidity(join_on_key([t["time"], t["weather"], t["fact"]]), year),
    }
    return _store_reports(spark, reports, f"{out}/reports")


CODED_REPORTS = [
    "peak_demand_time", "calendar_demand", "demand_extremes", "best_weekday_hours", "worst_weekday_hours",
    "temperature_frequency", "weather_frequency", "monthly_windspeed", "monthly_humidity",
    "demand_by_temperature", "monthly_summary", "monthly_demand", "peak_month_summary",
]


def coded_reports_job(spark, tables_dir, year=2017, out_dir=None):
    """Build the coded tables, then run and store the thirteen coded reports for the year.

    The calendar aggregate is stored first and the drill-downs (extremes,
    best and worst weekday hours) read their year rows from the stored fact
    table, as do the monthly summary and its peak month.
    """
    out = out_dir or fresh_dir(spark, "coded_reports")
    t = build_coded(demand_hours(spark, tables_dir), f"{out}/tables")
    reports = {name: getattr(R, name)(t, year) for name in CODED_REPORTS}
    return _store_reports(spark, reports, f"{out}/reports")


def hours_by_year_export(spark, tables_dir, out_dir=None):
    """Current readings written partitioned by year and zone_id; returns the table read back.

    A year report filtering on ``year`` then reads only that year's folders,
    and a busy zone is written by several tasks. Each data folder has its own
    default place below the shared folder.
    Each write publishes a new version, so writing again replaces the
    earlier export for readers and a stopped write is never read.
    """
    base = out_dir or job_dir(spark, "hours_by_year", hashlib.sha256(tables_dir.encode()).hexdigest()[:16])
    cur = current_readings(demand_hours(spark, tables_dir)).withColumn("year", F.year("ts"))
    publish(cur.hint("rebalance", "year", "zone_id"), base, partition_by=["year", "zone_id"])
    schema = T.StructType(HOURS_SCHEMA.fields + [T.StructField("year", T.IntegerType())])
    return read_published(spark, base, schema=schema).select(*schema.fieldNames())


def demand_analysis_job(spark, tables_dir, year=2017, out_dir=None, boosting_stages=100):
    """End-to-end analysis; returns one row per reported figure (step, name, value).

    Steps: clean readings (profile before and after), significance tests,
    walk-forward weekly forecast, classifier and regressor comparisons and
    the humidity k-means sweep.
    """
    from velocast.plans.models import grid_search, refit_and_predict
    from velocast.plans.analysis import scaled_features

    out = out_dir or fresh_dir(spark, "demand_analysis")
    cur = current_readings(demand_hours(spark, tables_dir))
    clean = cut_lineage(clean_complete_rows(cur))
    figures = []
    for r in cleaning_report(cur, clean).collect():
        figures.append(("clean", f"{r.stage}:{r.column_name}:non_null", float(r.non_null)))
    for r in S.simple_regression(clean).collect():
        figures += [("slopes", f"{r.feature}:slope", r.slope), ("slopes", f"{r.feature}:p_value", r.p_value)]
    v = S.variance_f_test(clean).first()
    figures += [("variance_test", "f_statistic", v.f_statistic), ("variance_test", "p_value", v.p_value)]
    t = S.pooled_t_test(clean).first()
    figures += [("t_test", "t_statistic", t.t_statistic), ("t_test", "p_value", t.p_value)]
    weekly = resample_weekly(filter_year(clean, year), "ts", "temp")
    fc = walk_forward_forecast(chronological_split(weekly), "temp")
    publish(fc, f"{out}/forecast")
    e = forecast_error(read_published(spark, f"{out}/forecast")).first()
    figures.append(("forecast", "rmse", e.rmse))
    feats = cut_lineage(scaled_features(clean, year))
    cls = compare_classifiers({
        "forest": cut_lineage(forest_classifier(feats)),
        "svm": cut_lineage(kernel_svm_classifier(feats)),
        "boosting": cut_lineage(boosted_classifier(feats, stages=boosting_stages)),
    })
    figures += [("classifiers", f"{r.model}:accuracy", r.accuracy) for r in cls.collect()]
    _, best = grid_search(feats)
    reg = compare_regressors({
        "mlp": cut_lineage(refit_and_predict(feats, best)),
        "forest": cut_lineage(forest_regressor(feats)),
    }, tie_winner="forest")
    figures += [("regressors", f"{r.model}:mse", r.mse) for r in reg.collect()]
    elbow = kmeans_elbow(filter_year(clean, year).select("humidity"), "humidity")
    figures += [("kmeans", f"k={r.k}:wcss", r.wcss) for r in elbow.collect()]
    rows = [(s, n, None if x is None else float(x)) for s, n, x in figures]
    result = spark.createDataFrame(rows, "step string, name string, value double")
    publish(result, f"{out}/figures")
    return read_published(spark, f"{out}/figures")


KEYED_TABLES_BUILD_SQL = with_current() + f"""
SELECT id, ts, season, weather, temp, temp_feel, humidity, windspeed, {HUMIDITY_CATEGORY} AS humidity_category,
       holiday, workingday,
       CASE WHEN holiday = 'No' THEN '0' WHEN holiday = 'Yes' THEN '1' ELSE '' END AS holiday_code,
       CASE WHEN workingday = 'No' THEN '0' WHEN workingday = 'Yes' THEN '1' ELSE '' END AS workingday_code,
       CAST(hour(ts) AS INTEGER) AS hour, {WEEK_NUMBER} AS week_number, {MONTH_NUMBER} AS month_number, demand
FROM cur
"""

CODED_TABLES_BUILD_SQL = with_current() + f"""
SELECT id, ts, season, holiday, workingday, humidity, windspeed, demand, {TEMP_CATEGORY} AS temp_category,
       CASE weather WHEN 'Clear or partly cloudy' THEN '1' WHEN 'Mist' THEN '2'
                    WHEN 'Light snow or rain' THEN '3' WHEN 'heavy rain/ice pellets/snow + fog' THEN '4'
                    ELSE '' END AS weather_code
FROM cur
"""

HOURS_BY_YEAR_EXPORT_SQL = with_current() + """
SELECT *, CAST(year(ts) AS INTEGER) AS year FROM cur
"""

"""Boundary rules of categories, codes, calendar parts and reports on edge rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions.categories import flag_code, humidity_category, temp_category, weather_code
from velocast.operators import reports as R
from velocast.operators.cleaning import drop_missing
from velocast.operators.normalize import coded_tables, keyed_readings, keyed_tables, rejoin_keyed
from velocast.operators.versions import current_readings
from tests.edge_rows import edge_hours


def _by_id(df, col):
    return [r[0] for r in df.orderBy("id").select(col).collect()]


def test_year_filter_keeps_only_the_year(spark):
    df = cal.filter_year(edge_hours(spark), 2017)
    assert sorted(r.id for r in df.select("id").collect()) == [2, 3, 4, 5, 6]


def test_drop_missing(spark):
    df = drop_missing(edge_hours(spark).select(*[c for c in edge_hours(spark).columns]))
    assert sorted(r.id for r in df.select("id").collect()) == [1, 2, 4, 5, 7]


def test_categories_and_codes(spark):
    df = edge_hours(spark).select(
        "id",
        temp_category("temp_feel").alias("tc"),
        humidity_category("humidity").alias("hc"),
        weather_code("weather").alias("wc"),
        flag_code("holiday").alias("hol"),
        cal.monday_week("ts").alias("wk"),
    )
    assert _by_id(df, "tc") == ["Cold", "", "Mild", "", "Hot", None, "Cold"]
    assert _by_id(df, "hc") == ["Dry", "Oppressive", "Sticky", "Oppressive", "Sticky", None, "Oppressive"]
    assert _by_id(df, "wc") == ["2", "1", "3", "4", "", "", "2"]
    assert _by_id(df, "hol")[5] == ""
    assert _by_id(df, "wk") == ["01", "01", "01", "01", "02", "01", "01"]


def test_calendar_names_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2017, 3, 12, 2, 0),)], "ts timestamp_ntz")
        r = df.select(cal.hour_number("ts"), cal.weekday_name("ts"), cal.month_name("ts")).first()
        assert tuple(r) == ("02", "Sunday", "March")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_coldest_moments_keeps_ties_over_all_years(spark):
    t = keyed_readings(current_readings(edge_hours(spark)))
    rows = sorted(r.demand for r in R.coldest_moments(t).collect())
    assert rows == [2.0, 9.0]


def test_workingday_conditions_skip_blanks(spark):
    t = keyed_readings(current_readings(edge_hours(spark)))
    out = {r.workingday: r for r in R.workingday_conditions(t, 2017).collect()}
    assert out["No"].avg_windspeed == 4.0


def test_peak_demand_time_breaks_ties_by_earliest(spark):
    t = coded_tables(current_readings(edge_hours(spark)))
    assert R.peak_demand_time(t, 2017).first().ts == dt.datetime(2017, 1, 2, 0, 0)


def test_demand_extremes_keep_ties(spark):
    t = coded_tables(current_readings(edge_hours(spark)))
    got = sorted((r.weekday_name, r.month, r.avg_demand) for r in R.demand_extremes(t, 2017).collect())
    assert got == [("Monday", "January", 9.0), ("Sunday", "December", 1.0), ("Tuesday", "January", 9.0)]


def test_weekday_hours_follow_the_winning_weekday(spark):
    t = coded_tables(current_readings(edge_hours(spark)))
    best = [tuple(r) for r in R.best_weekday_hours(t, 2017).collect()]
    assert best == [("00", "Monday", 9.0)]
    worst = [tuple(r) for r in R.worst_weekday_hours(t, 2017).collect()]
    assert worst == [("23", "Sunday", 2.5), ("00", "Sunday", 2.0)]


def test_weather_frequency_counts_each_row_once(spark):
    t = coded_tables(current_readings(edge_hours(spark)))
    out = {r.weather: r["count"] for r in R.weather_frequency(t, 2017).collect()}
    assert sum(out.values()) == 5 and out[None] == 2


def test_keyed_tables_rejoin_to_input(spark):
    cur = current_readings(edge_hours(spark))
    joined = rejoin_keyed(keyed_tables(cur))
    assert joined.count() == cur.count()
    back = joined.select("id", "ts", "season", "weather", "temp", "demand").exceptAll(
        cur.select("id", "ts", "season", "weather", "temp", "demand")
    )
    assert back.count() == 0


def test_latest_version_wins(spark):
    base = edge_hours(spark)
    newer = base.where("id = 2").withColumn("demand", F.lit(7.5)).withColumn(
        "recorded_at", F.col("recorded_at") + F.expr("INTERVAL 1 HOUR")
    )
    cur = current_readings(base.unionByName(newer).unionByName(base))
    assert cur.count() == 7
    assert cur.where("id = 2").first().demand == 7.5

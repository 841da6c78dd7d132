"""Refresh, repair, clustering and scoring jobs. Stray labels and humidity values are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from tests.edge_rows import edge_hours
from tests.sql_check import assert_same_rows
from velocast.functions.categories import WEATHER_LABELS, known_label
from velocast.operators.normalize import coded_tables, join_on_key
from velocast.operators.reports import yearly_monthly_summary
from velocast.plans import feed, jobs, reports, storage
from velocast.plans.monthly import refresh_monthly_summary, stored_monthly_summary
from velocast.sources.sinks import committed_versions, read_published


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_feed_refresh_reports_changes_and_can_be_repeated(spark, request, tmp_path, data):
    folder, out = request.getfixturevalue(data), str(tmp_path)
    assert_same_rows(feed.feed_refresh_job(spark, folder, out), feed.FEED_REFRESH_SQL, folder)
    tables = [read_published(spark, f"{out}/{name}") for name in ("hours", "summary")]
    assert_same_rows(tables[0], feed.HOURS_UPSERT_SQL, folder)
    whole = yearly_monthly_summary(coded_tables(tables[0]))
    kept = stored_monthly_summary(spark, f"{out}/summary").select(*whole.columns)
    assert kept.orderBy("year", "month").toPandas().equals(whole.toPandas())
    again = feed.feed_refresh_job(spark, folder, out)
    assert again.where("readings_before <> readings_after").count() == 0
    for name, before in zip(("hours", "summary"), tables):
        after = read_published(spark, f"{out}/{name}")
        assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_refresh_writes_only_the_months_that_changed(spark, tmp_path):
    base, hours = str(tmp_path / "summary"), edge_hours(spark)
    refresh_monthly_summary(hours, base)
    refresh_monthly_summary(hours, base)
    assert len(committed_versions(spark, base)) == 1
    # Reading 1 moves from December 2016, which it leaves empty, to January 2018.
    moved = hours.withColumn("ts", F.when(F.col("id") == 1, F.lit("2018-01-05 00:00:00").cast("timestamp_ntz")).otherwise(F.col("ts")))
    refresh_monthly_summary(moved, base)
    written = {(r.year, r.month) for r in read_published(spark, base).collect()}
    assert written == {(2016, "December"), (2018, "January")}
    whole = yearly_monthly_summary(coded_tables(moved))
    kept = stored_monthly_summary(spark, base).select(*whole.columns)
    assert kept.orderBy("year", "month").toPandas().equals(whole.toPandas())
    refresh_monthly_summary(moved.limit(0), base)
    assert stored_monthly_summary(spark, base).isEmpty()


def test_known_labels_ignore_case_and_outer_space(spark):
    values = ["Mist", " mIST \n", "　heavy RAIN/ice pellets/snow + fog", "Mi st", "Mıst", "", None, "hail"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    found = [r[0] for r in rows.orderBy("id").select(known_label("v", WEATHER_LABELS)).collect()]
    assert found == ["Mist", "Mist", WEATHER_LABELS[3], None, None, None, None, None]


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_label_repair_lists_unknown_labels(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    mended = storage.label_repair_job(spark, folder, str(tmp_path))
    assert_same_rows(mended, storage.LABEL_REPAIR_SQL, folder)
    lost = sum(reports.current(spark, folder).where(f"{c} is not null").count() - mended.where(f"{c} is not null").count()
               for c in storage.KNOWN_LABELS)
    listed = read_published(spark, f"{tmp_path}/unknown_labels").groupBy().sum("readings").first()[0]
    assert (listed or 0) == lost


def test_keyed_tables_join_without_a_shuffle(spark, sf0001, tmp_path):
    tables = jobs.build_keyed(reports.current(spark, sf0001), str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = join_on_key([tables["time"].where("year = 2017"), tables["weather"], tables["holiday"], tables["fact"]])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
        assert joined.count() == tables["time"].where("year(ts) = 2017").count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert read_published(spark, f"{tmp_path}/fact").count() == tables["fact"].count()
    assert read_published(spark, f"{tmp_path}/backup_1").count() == tables["fact"].count() // 2


def test_keyed_reports_match_those_of_the_readings(spark, sf0001, tmp_path):
    stored = jobs.keyed_reports_job(spark, sf0001, out_dir=str(tmp_path))
    assert {r.report for r in stored.collect()} == {"coldest_moments", "workingday_conditions", "top_week_demand", "demand_by_humidity"}
    for row in stored.collect():
        assert_same_rows(read_published(spark, row.location), getattr(reports, f"{row.report.upper()}_SQL"), sf0001)


def test_coded_reports_are_all_stored(spark, sf0001, tmp_path):
    stored = jobs.coded_reports_job(spark, sf0001, out_dir=str(tmp_path)).collect()
    assert [r.report for r in stored] == jobs.CODED_REPORTS and all(r.rows > 0 for r in stored)

"""Outages, weather gaps, the history of readings and the drivers of demand. Faulty values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same_rows
from velocast.operators.least_squares import linear_effects
from velocast.plans import analysis, history, planning, weather
from velocast.plans.feed import HOURS_UPSERT_SQL

FOLDERS = pytest.mark.parametrize("data", ["sf0001", "odd_dir"])


@FOLDERS
def test_outages_match_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(planning.station_outages(spark, folder), planning.STATION_OUTAGES_SQL, folder)


@FOLDERS
def test_filled_weather_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(weather.weather_gap_fill(spark, folder), weather.WEATHER_GAP_FILL_SQL, folder)


def test_gaps_are_filled_from_the_zone_only(spark):
    at = lambda hour: dt.datetime(2017, 3, 12, hour, 30)
    rows = [(1, 1, at(0), 10.0, 50.0), (2, 1, at(1), None, 0.0), (3, 1, at(2), -99.0, 60.0), (4, 1, at(4), 18.0, float("nan")),
            (5, 2, at(1), None, 40.0), (6, 1, None, None, 70.0), (7, 1, at(4), -99.0, 80.0)]
    frame = spark.createDataFrame(rows, "id long, zone_id long, ts timestamp_ntz, temp double, humidity double").selectExpr(
        "*", "'x' as season", "'x' as holiday", "'x' as workingday", "'x' as weather", "5D as temp_feel", "1D as windspeed", "2D as demand")
    found = {r.id: (r.temp, r.humidity, r.filled) for r in weather.fill_weather(frame).collect()}
    assert found == {1: (10, 50, []), 2: (12, 55, ["temp", "humidity"]), 3: (14, 60, ["temp"]), 4: (18, 80, ["humidity"]),
                     5: (None, 40, []), 6: (None, 70, []), 7: (18, 80, ["temp"])}


@FOLDERS
def test_history_matches_sql_and_can_be_extended_again(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    first = history.reading_version_history(spark, folder, str(tmp_path))
    assert_same_rows(first, history.READING_VERSION_HISTORY_SQL, folder)
    assert_same_rows(history.readings_at(first, dt.datetime(9000, 1, 1)), HOURS_UPSERT_SQL, folder)
    again = history.reading_version_history(spark, folder, str(tmp_path))
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_effects_equal_a_fit_to_all_rows(spark):
    draw = np.random.default_rng(4)
    a, b = draw.normal(20, 5, 500), draw.normal(60, 9, 500)
    season, day = draw.choice(["fall", "spring", "winter"], 500), draw.choice(["No", "Yes"], 500)
    y = 3 + 0.2 * a + (season == "winter") - 0.5 * (day == "Yes") + draw.normal(0, 1, 500)
    rows = spark.createDataFrame([(*map(float, v[:3]), *map(str, v[3:])) for v in zip(a, b, y, season, day)],
                                 "a double, b double, y double, season string, day string")
    got = linear_effects(rows, "y", ["a", "b"], ["season", "day"]).toPandas()
    x = np.column_stack([np.ones(500), a, b, season == "spring", season == "winter", day == "Yes"]).astype(float)
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ best) ** 2).sum() / (500 - 6))
    assert got.feature.tolist() == ["constant", "a", "b", "season", "season", "day"]
    assert got.label.tolist()[3:] == ["spring", "winter", "Yes"] and (got.n == 500).all()
    np.testing.assert_allclose(got.coefficient, best, rtol=1e-8)
    np.testing.assert_allclose(got.std_error, error, rtol=1e-8)
    np.testing.assert_allclose(got.t_statistic, best / error, rtol=1e-8)
    assert got.p_value.between(0, 1).all() and got.p_value[1] < 1e-6
    same = linear_effects(rows.withColumn("b", F.col("a") * 2), "y", ["a", "b"], ["season"])
    assert same.where("coefficient is not null or p_value is not null").isEmpty()
    assert linear_effects(rows.limit(0), "y", ["a", "b"], ["season"]).where("n = 0 and p_value is null").count() == 3


@FOLDERS
def test_demand_drivers_cover_all_known_rows(spark, request, data):
    found = analysis.demand_drivers(spark, request.getfixturevalue(data)).toPandas()
    assert found.feature.tolist()[:4] == ["constant", "temp", "humidity", "windspeed"]
    assert found.n.nunique() == 1 and not found.duplicated(["feature", "label"]).any()

"""Typed tables of readings: CSV loads, appends and removed columns."""

from __future__ import annotations

import csv

import pytest

from tests.sql_check import assert_same_rows
from velocast.plans import forecast, reports, storage
from velocast.sources.sinks import current_version, read_published
from velocast.sources.tables import RECORD_COLUMNS

# Made-up records with text that CSV files must quote.
RECORDS = [
    ["1", "2017-01-01 00:00:00", " spring ", 'say "hi", then', "two\nlines", "Schn\u00e9e", "0.1", "", "3", "4", "5.25"],
    ["2", "2017-01-01 01:00:00.000250", "", "No", "back\\slash", "Mist", "-1", "2", "3", "4", ""],
]


def write_csv(folder, records, header):
    folder.mkdir()
    for i, record in enumerate(records):
        with open(folder / f"{i}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows([RECORD_COLUMNS, record] if header else [record])
    return str(folder)


@pytest.mark.parametrize("header", [True, False])
def test_csv_load_keeps_every_value(spark, tmp_path, header):
    files = write_csv(tmp_path / "files", RECORDS, header)
    rows = storage.load_readings(spark, files, header, str(tmp_path / "table")).orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2]
    assert tuple(rows[0])[2:] == (" spring ", 'say "hi", then', "two\nlines", "Schn\u00e9e", 0.1, None, 3.0, 4.0, 5.25)
    assert rows[1].ts.microsecond == 250 and rows[1].season is None and rows[1].workingday == "back\\slash"


def test_loaded_readings_are_stored_small(spark, tmp_path):
    rows = storage.load_readings(spark, write_csv(tmp_path / "files", RECORDS, False), False, str(tmp_path / "table"))
    assert all(".zstd." in file for file in rows.inputFiles())


@pytest.mark.parametrize("bad", [["x", *RECORDS[1][1:]], RECORDS[1][:10], [*RECORDS[1], "more"], RECORDS[0]],
                         ids=["type", "missing field", "extra field", "repeated id"])
def test_bad_csv_files_store_nothing(spark, tmp_path, bad):
    files = write_csv(tmp_path / "files", [RECORDS[0], bad], False)
    with pytest.raises(Exception):
        storage.load_readings(spark, files, False, str(tmp_path / "table"))
    assert current_version(spark, str(tmp_path / "table")) is None


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_append_refuses_held_ids_and_can_be_repeated(spark, request, tmp_path, data):
    folder, out = request.getfixturevalue(data), str(tmp_path / "out")
    assert_same_rows(storage.append_new_readings(spark, folder, out), storage.APPEND_NEW_READINGS_SQL, folder)
    assert_same_rows(storage.append_new_readings(spark, folder, out), storage.APPEND_NEW_READINGS_SQL, folder)
    refused = read_published(spark, f"{out}/refused")
    assert refused.columns == ["batch_id", "line_no", "id"] and refused.count() > 0


def test_removed_columns_stay_removed(spark, sf0001, tmp_path):
    base = str(tmp_path / "table")
    assert_same_rows(storage.drop_stored_columns(spark, sf0001, base=base), storage.DROP_STORED_COLUMNS_SQL, sf0001)
    version = current_version(spark, base)
    storage.drop_stored_columns(spark, sf0001, base=base)
    assert current_version(spark, base) == version


@pytest.mark.parametrize("job,scans", [
    (reports.coldest_moments, 2), (reports.workingday_conditions, 1), (reports.top_week_demand, 1),
    (reports.demand_by_humidity, 1), (reports.best_weekday_hours, 1), (reports.worst_weekday_hours, 1),
    (reports.weather_frequency, 1), (reports.peak_month_summary, 1),
], ids=lambda x: getattr(x, "__name__", str(x)))
def test_reports_read_the_readings_once(spark, sf0001, job, scans):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == scans


def test_zone_backtest_covers_every_zone(spark, sf0001):
    rows = forecast.zone_weekly_ma1_backtest(spark, sf0001).collect()
    zones = reports.current(spark, sf0001).where("ts is not null and demand is not null").select("zone_id").distinct()
    assert len(rows) == zones.count()
    assert all(r.test_weeks == r.weeks - int(r.weeks * 0.7) and r.forecasts <= r.test_weeks for r in rows)

"""Small building blocks that jobs combine, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from velocast.functions.calendar import parse_timestamp
from velocast.operators.cleaning import drop_duplicate_records, filter_present
from velocast.operators.normalize import CODED_TIME, coded_tables
from velocast.sources.tables import RECORD_SCHEMA

READING = (1, datetime(2017, 3, 12, 2), "spring", "No", "No", "Mist", 9.5, 10.0, 70.0, 0.0, 1.5)


def test_present_text_is_neither_null_nor_empty(spark):
    rows = spark.createDataFrame([("a", 1), ("", 2), (None, 3), (" ", None)], "t string, n int")
    assert [r.t for r in filter_present(rows, "t").collect()] == ["a", " "]
    assert [r.n for r in filter_present(rows, "n").collect()] == [1, 2, 3]


def test_whole_repeats_appear_once(spark):
    other = (*READING[:-1], None)
    rows = spark.createDataFrame([READING, READING, other, other], RECORD_SCHEMA)
    assert sorted(map(str, map(tuple, drop_duplicate_records(rows).collect()))) == sorted(map(str, [READING, other]))


def test_only_real_times_are_parsed(spark):
    texts = ["2017-03-12 02:00:00", "2017-02-30 10:00:00", "31/12/2017 10:00", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(parse_timestamp("t")).collect()] == [datetime(2017, 3, 12, 2), None, None, None, None]


def test_the_plain_time_table_has_calendar_numbers(spark):
    time = coded_tables(spark.createDataFrame([READING], RECORD_SCHEMA))["time"]
    assert time.columns == CODED_TIME and time.first().ts == datetime(2017, 3, 12, 2)
    assert int(time.first().hour_number) == 2 and int(time.first().month_number) == 3

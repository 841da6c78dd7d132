"""Line rules of the feed parser and idempotence of the upsert.

The uploaded lines below are made up for the tests, including the
deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt

from velocast.operators.upsert import feed_versions, merge_versions
from velocast.sources import feed as FD
from tests.edge_rows import edge_hours

T0 = dt.datetime(2019, 1, 1, 0, 0, 0)
GOOD = "10,2017-05-01 10:00:00,spring,No,Yes,Mist,12.5,12,80,3.5,2.1"


def _feed(spark, lines, batch=1, station=101, name="a.csv", start=T0):
    rows = [(batch, station, name, i + 1, line, start + dt.timedelta(milliseconds=i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "batch_id long, station_id long, file_name string, line_no int, line string, received_at timestamp_ntz"
    )


def test_reasons_in_order(spark):
    lines = [
        FD.HEADER, "", GOOD,
        "11,2017-05-01 10:00:00,spring,No,Yes,Mist,1,2,3",
        "x1,2017-05-01 10:00:00,spring,No,Yes,Mist,1,2,3,4,5",
        "99999999999999999999,2017-05-01 10:00:00,spring,No,Yes,Mist,1,2,3,4,5",
        "12,2017-02-30 10:00:00,spring,No,Yes,Mist,1,2,3,4,5",
        "13,31/12/2017 10:00,spring,No,Yes,Mist,1,2,3,4,5",
        "14,2017-05-01 10:00:00,spring,No,Yes,Mist,n/a,2,3,4,5",
        "15,2017-05-01 10:00:00,spring,No,Yes,Mist,1.,2,3,4,5",
        "16,2017-05-01 10:00:00,,,,,,,,,",
    ]
    got = {r.line_no: r.reason for r in FD.parse_feed(_feed(spark, lines)).collect()}
    assert 1 not in got and 2 not in got
    assert got[3] is None and got[11] is None
    assert got[4] == "field_count"
    assert got[5] == "bad_id" and got[6] == "bad_id"
    assert got[7] == "bad_timestamp" and got[8] == "bad_timestamp"
    assert got[9] == "bad_number" and got[10] == "bad_number"
    empty = FD.valid_readings(FD.parse_feed(_feed(spark, lines))).where("id = 16").first()
    assert empty.season is None and empty.temp is None and empty.ts == dt.datetime(2017, 5, 1, 10)


def test_repeated_upload_counts_once(spark):
    first = _feed(spark, [GOOD], batch=1, start=T0)
    again = _feed(spark, [GOOD], batch=2, start=T0 + dt.timedelta(hours=1))
    valid = FD.valid_readings(FD.parse_feed(first.unionByName(again)))
    assert [r.batch_id for r in valid.collect()] == [1]


def test_upsert_takes_latest_and_is_idempotent(spark):
    hours = edge_hours(spark)
    line = "2,2017-01-01 00:00:00,spring,Yes,No,Clear or partly cloudy,-2,10,55,0,5.5"
    feed = _feed(spark, [line, "900,2017-06-01 12:00:00,summer,No,Yes,Mist,20,20,50,1,3"], station=105)
    stations = spark.createDataFrame([(105, 1007)], "station_id long, zone_id long")
    versions = feed_versions(FD.valid_readings(FD.parse_feed(feed)), stations)
    once = merge_versions(hours, versions)
    twice = merge_versions(once, versions)
    assert once.count() == 8
    assert once.where("id = 2").first().demand == 5.5
    assert once.where("id = 900").first().zone_id == 1007
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))

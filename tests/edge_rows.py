"""Small hand-written readings that pin the boundary rules.

The values are made up for the tests: stray labels ('Hail', 'Maybe', 'Dust'),
a blank windspeed and a row with missing measures.
"""

from __future__ import annotations

import datetime as dt

from velocast.sources.tables import HOURS_SCHEMA

_ROWS = [
    (1, "2016-12-31 23:00:00", "winter", "No", "No", "Mist", -2.0, 9.5, 54.0, 4.0, 9.0),
    (2, "2017-01-01 00:00:00", "spring", "Yes", "No", "Clear or partly cloudy", -2.0, 10.0, 55.0, 0.0, 2.0),
    (3, "2017-01-01 23:00:00", "spring", "Yes", "No", "Light snow or rain", 8.0, 10.5, 56.0, None, 4.0),
    (4, "2017-01-02 00:00:00", "spring", "No", "Yes", "heavy rain/ice pellets/snow + fog", 20.0, 25.0, 65.0, 12.0, 9.0),
    (5, "2017-01-03 08:00:00", "spring", "No", "Yes", "Hail", 22.0, 25.5, 64.0, 6.0, 9.0),
    (6, "2017-12-31 23:00:00", "winter", "Maybe", "No", "Dust", None, None, None, 8.0, 1.0),
    (7, "2018-01-01 00:00:00", "spring", "Yes", "No", "Mist", 5.0, 4.0, 80.0, 10.0, 3.0),
]


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def edge_hours(spark):
    rows = [
        (r[0], _ts(r[1]), *r[2:], 100 + r[0], 1001, _ts(r[1]) + dt.timedelta(minutes=30))
        for r in _ROWS
    ]
    return spark.createDataFrame(rows, HOURS_SCHEMA)

"""Constant columns over several partitions, odd feed lines, headerless files and daylight saving."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from velocast.sources.csv import load_csv_inferred
from velocast.sources.feed import NUMBER_PATTERN
from velocast.streaming.zone_demand import hour_start


def constant_rows(spark):
    """Six rows of one temperature in two partitions, whose partial sums don't cancel exactly."""
    rows = [(7.3, float(i), 7.3, "No" if i % 2 else "Yes") for i in range(6)]
    return spark.createDataFrame(rows, "temp double, demand double, flat double, workingday string").repartition(2)


def test_a_number_with_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\n",), ("1.5\r",)], "field string")
    assert rows.where(F.col("field").rlike(NUMBER_PATTERN)).count() == 1


def test_files_without_header_keep_their_first_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,at\n1,x,2017-01-02 03:04:05\n")
    (tmp_path / "b.csv").write_text("2,7,\n3,,2017-01-02 03:04:05\n")
    rows = load_csv_inferred(spark, str(tmp_path), ["id", "name", "at"])
    assert rows.dtypes == [("id", "bigint"), ("name", "string"), ("at", "timestamp_ntz")]
    assert sorted(r.id for r in rows.collect()) == [1, 2, 3]


def test_hours_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT explode(array(timestamp_ntz'2017-03-12 02:30:00', timestamp_ntz'2017-03-12 03:30:00')) AS ts")
        assert sorted(str(r[0]) for r in rows.select(hour_start()).collect()) == ["2017-03-12 02:00:00", "2017-03-12 03:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

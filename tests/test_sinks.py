"""Round trips through the table sinks and the CSV loaders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from velocast.sources.csv import load_csv, load_csv_inferred
from velocast.sources.sinks import (
    append_table, backup_table, drop_table_columns, publish, read_published, save_table,
)
from velocast.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA
from tests.edge_rows import edge_hours


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_replaces_and_keeps_versions(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    a = spark.range(5)
    b = spark.range(3)
    publish(a, base)
    assert read_published(spark, base).count() == 5
    publish(b, base)
    assert _rows(read_published(spark, base)) == _rows(b)
    assert len([d for d in os.listdir(base) if d.startswith("_v=")]) == 2


def test_uncommitted_version_is_never_read(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    publish(spark.range(4), base)
    os.makedirs(os.path.join(base, "_v=999999999999999-partial"))
    assert read_published(spark, base).count() == 4


def test_save_append_backup_and_drop_columns(spark):
    root = tempfile.mkdtemp(prefix="sinks-")
    df = edge_hours(spark)
    save_table(df, f"{root}/t", "error")
    with pytest.raises(Exception):
        save_table(df, f"{root}/t", "error")
    save_table(spark.range(1), f"{root}/t", "ignore")
    assert spark.read.parquet(f"{root}/t").count() == 7
    append_table(df.select("id", "demand"), f"{root}/a", schema=df.select("id", "demand").schema)
    append_table(df.select("id", "demand"), f"{root}/a")
    assert spark.read.parquet(f"{root}/a").count() == 14
    backup_table(df, f"{root}/backup")
    assert _rows(spark.read.parquet(f"{root}/backup")) == _rows(df)
    publish(df, f"{root}/p")
    drop_table_columns(spark, f"{root}/p", ["temp", "humidity"])
    assert "temp" not in read_published(spark, f"{root}/p").columns


def test_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    df = edge_hours(spark).select(*RECORD_COLUMNS)
    out = df.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
    out.coalesce(1).write.option("header", True).csv(f"{root}/with_header")
    out.coalesce(1).write.option("header", False).csv(f"{root}/no_header")
    back = load_csv(spark, f"{root}/with_header", RECORD_SCHEMA, header=True)
    assert _rows(back) == _rows(df)
    assert _rows(load_csv(spark, f"{root}/no_header", RECORD_SCHEMA, header=False)) == _rows(df)
    inferred = load_csv_inferred(spark, f"{root}/with_header", RECORD_SCHEMA.fieldNames())
    assert inferred.columns == RECORD_COLUMNS
    assert dict(inferred.dtypes)["id"] in ("int", "bigint")
    assert inferred.count() == 7

"""Jobs that keep a typed table of readings: load it, append to it, remove columns from it."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.categories import KNOWN_LABELS, known_label
from velocast.operators.relational import key_violations
from velocast.operators.versions import current_readings
from velocast.plans.feed import _CLASSIFIED, ingest
from velocast.plans.sql_parts import with_current
from velocast.session import fresh_dir
from velocast.sources.csv import load_csv
from velocast.sources.sinks import append_table, current_version, drop_table_columns, publish, read_published, save_table
from velocast.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA, demand_hours, feed_lines

# Columns that the weather table takes over.
WEATHER_COLUMNS = ["weather", "temp", "temp_feel", "humidity", "windspeed"]


def load_readings(spark: SparkSession, files: str, header: bool, out_dir: str | None = None) -> DataFrame:
    """Load CSV files of readings by column position into a typed table.

    A field that does not fit its type, a record without exactly eleven fields
    or an id that occurs twice ends the load with an error before anything is stored.
    """
    rows = load_csv(spark, files, header=header)
    repeated = key_violations(rows, "id").first()
    if repeated is not None:
        raise ValueError(f"id {repeated['id']} occurs {repeated['count']} times")
    base = out_dir or fresh_dir(spark, "loaded_readings")
    publish(rows, base, compression="zstd")
    return read_published(spark, base, RECORD_SCHEMA)


def append_readings(readings: DataFrame, base: str, refused_dir: str) -> DataFrame:
    """Append uploaded readings to the table at ``base`` unless it holds their id; returns the whole table.

    Of several new readings with one id the first received is appended. The
    others, and those whose id is held, are published to ``refused_dir``.
    """
    spark = readings.sparkSession
    held = spark.read.schema(RECORD_SCHEMA).parquet(base).select("id", F.lit(True).alias("_held"))
    received = Window.partitionBy("id").orderBy("received_at", "batch_id", "line_no")
    marked = readings.withColumn("_place", F.row_number().over(received)).join(held, "id", "left")
    new = (F.col("_place") == 1) & F.col("_held").isNull()
    publish(marked.where(~new).select("batch_id", "line_no", "id"), refused_dir)
    append_table(marked.where(new), base, RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(base)


def append_new_readings(spark, tables_dir, out_dir=None):
    """Create the readings table from the current readings if absent, then append the valid feed lines."""
    out = out_dir or fresh_dir(spark, "append_new_readings")
    save_table(current_readings(demand_hours(spark, tables_dir)).select(*RECORD_COLUMNS), f"{out}/readings", "ignore")
    valid, _ = ingest(spark, feed_lines(spark, tables_dir), f"{out}/feed")
    return append_readings(valid, f"{out}/readings", f"{out}/refused")


APPEND_NEW_READINGS_SQL = with_current(_CLASSIFIED) + f"""
SELECT {", ".join(RECORD_COLUMNS)} FROM cur
UNION ALL
SELECT {", ".join(RECORD_COLUMNS)} FROM (
  SELECT * FROM v ANTI JOIN cur USING (id)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, batch_id, line_no) = 1)
"""


def drop_stored_columns(spark, tables_dir, columns: Sequence[str] = WEATHER_COLUMNS, base=None):
    """Store the current readings if absent, then remove ``columns`` from the stored table."""
    base = base or fresh_dir(spark, "drop_stored_columns")
    if current_version(spark, base) is None:
        publish(current_readings(demand_hours(spark, tables_dir)).select(*RECORD_COLUMNS), base)
    drop_table_columns(spark, base, columns)
    return read_published(spark, base)


DROP_STORED_COLUMNS_SQL = with_current() + "SELECT id, ts, season, holiday, workingday, demand FROM cur"


def label_repair_job(spark, tables_dir, out_dir=None):
    """Store the current readings with mended labels and return them.

    Labels that differ from a known one only in case or outer white space become that label, all others
    null. The stored values of the others are counted in ``<out_dir>/unknown_labels``, the mended table is
    ``<out_dir>/readings``. Mending a mended table changes nothing.
    """
    out = out_dir or fresh_dir(spark, "label_repair")
    publish(current_readings(demand_hours(spark, tables_dir)).select(*RECORD_COLUMNS), f"{out}/before")
    before = read_published(spark, f"{out}/before")
    mended = {name: known_label(name, labels) for name, labels in KNOWN_LABELS.items()}
    unknown = F.array(*(F.struct(F.lit(name).alias("column_name"), F.when(label.isNull(), F.col(name)).alias("value"))
                        for name, label in mended.items()))
    publish(before.select(F.inline(unknown)).where("value is not null").groupBy("column_name", "value")
            .agg(F.count("*").alias("readings")), f"{out}/unknown_labels")
    publish(before.withColumns(mended), f"{out}/readings")
    return read_published(spark, f"{out}/readings")


def _known_label_sql(name: str) -> str:
    folded = rf"translate(regexp_replace({name}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in KNOWN_LABELS[name])
    return f"CASE {folded} {cases} END AS {name}"


LABEL_REPAIR_SQL = with_current() + "SELECT " + ", ".join(
    _known_label_sql(c) if c in KNOWN_LABELS else c for c in RECORD_COLUMNS) + " FROM cur"

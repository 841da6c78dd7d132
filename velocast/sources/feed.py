"""Parsing uploaded CSV lines into typed readings.

Stations upload CSV files; the feed table holds one row per uploaded line
(batch_id, station_id, file_name, line_no, line, received_at). A data line
carries the eleven record fields, comma separated without quoting, with
timestamps written ``YYYY-MM-DD HH:MM:SS`` and empty fields for missing
values. Everything here is built from JVM column expressions: one pass over
the lines, no Python per row.

Rules, in the order a line is checked:

* empty lines and lines equal to the header are skipped (not rejected);
* ``field_count``: not exactly 11 fields;
* ``bad_id``: field 1 is not a base-10 integer that fits 64 bits;
* ``bad_timestamp``: field 2 is not a real calendar time written exactly
  ``YYYY-MM-DD HH:MM:SS``;
* ``bad_number``: a measure (fields 7-11) is neither empty nor a plain
  decimal number (optional minus sign, digits, optional point and digits).

When a file name was uploaded more than once, only its earliest upload
(earliest first line received, then smallest batch_id) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators.joins import join_small
from velocast.operators.versions import latest_per_key
from velocast.sources.tables import MEASURE_COLUMNS, RECORD_COLUMNS, TEXT_COLUMNS

# Header line of an uploaded file: the eleven field names in record order.
HEADER = "id,timestamp,season,holiday,workingday,weather,temp,temp_feel,humidity,windspeed,demand"
FIELD_COUNT = 11
INTEGER_PATTERN = r"^-?[0-9]+\z"
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
LINE_COLUMNS = ["batch_id", "station_id", "file_name", "line_no", "received_at"]
REJECT_REASONS = ["field_count", "bad_id", "bad_timestamp", "bad_number"]


def first_uploads(received: DataFrame) -> DataFrame:
    """``batch_id`` of the earliest upload of each file name, for ``file_name, batch_id, first_received``."""
    uploads = received.groupBy("file_name", "batch_id").agg(F.min("first_received").alias("first_received"))
    order = [F.col("first_received").asc(), F.col("batch_id").asc()]
    return latest_per_key(uploads, ["file_name"], order).select("batch_id")


def counted_uploads(feed: DataFrame) -> DataFrame:
    """Lines of the earliest upload of each file name; repeated uploads are dropped.

    Uploads are first reduced to one row each (map-side combined), so a file
    uploaded very many times never gathers its lines in one task; the
    winning batch ids then filter the lines through a semi join whose small
    side is broadcast only below a checked size.
    """
    received = feed.select("file_name", "batch_id", F.col("received_at").alias("first_received"))
    return join_small(feed, first_uploads(received), on="batch_id", how="left_semi")


def _field(i: int) -> Column:
    return F.get(F.col("__f"), i)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its parsed fields and ``reason`` (null when valid)."""
    body = lines.where((F.col("line") != "") & (F.col("line") != HEADER))
    fields = body.withColumn("__f", F.split(F.col("line"), ",", -1))
    n = F.size("__f")
    f_id, f_ts = _field(0), _field(1)
    id_ok = f_id.rlike(INTEGER_PATTERN) & f_id.try_cast("long").isNotNull()
    ts_ok = f_ts.rlike(TIMESTAMP_PATTERN) & f_ts.try_cast("timestamp_ntz").isNotNull()
    num_ok = None
    for i in range(6, 11):
        ok = (_field(i) == "") | _field(i).rlike(NUMBER_PATTERN)
        num_ok = ok if num_ok is None else num_ok & ok
    reason = (
        F.when(n != FIELD_COUNT, "field_count")
        .when(~id_ok, "bad_id")
        .when(~ts_ok, "bad_timestamp")
        .when(~num_ok, "bad_number")
    )
    def empty_null(c: Column) -> Column:
        return F.when(c != "", c)
    typed = [
        f_id.try_cast("long").alias("id"),
        f_ts.try_cast("timestamp_ntz").alias("ts"),
    ]
    typed += [empty_null(_field(2 + i)).alias(c) for i, c in enumerate(TEXT_COLUMNS)]
    typed += [empty_null(_field(6 + i)).try_cast("double").alias(c) for i, c in enumerate(MEASURE_COLUMNS)]
    return fields.select(*LINE_COLUMNS, "line", reason.alias("reason"), *typed)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Classified lines of the counted uploads (see ``classify_lines``)."""
    return classify_lines(counted_uploads(feed))


def valid_readings(classified: DataFrame) -> DataFrame:
    """Valid lines as typed readings, with the line's upload columns first."""
    return classified.where(F.col("reason").isNull()).select(*LINE_COLUMNS, *RECORD_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: where each rejected line came from and why."""
    return classified.where(F.col("reason").isNotNull()).select(
        "batch_id", "line_no", "reason", "station_id", "file_name", "received_at", "line"
    )


def reject_counts(classified: DataFrame) -> DataFrame:
    """Rejected lines per uploading station and reason."""
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("station_id", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )

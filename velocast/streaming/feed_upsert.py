"""Continuous ingestion of feed uploads into the hourly table.

Each micro-batch, through ``foreachBatch``, logs three things: which uploads it
held and when each was first received, the valid lines as new versions, and
the rejected lines with their reason. It reads nothing that earlier batches wrote.

Which upload of a file name counts, the earliest received, is decided when the
table is read, so neither the order in which files arrive nor how they are cut into
batches matters.

Every write of batch ``b`` goes to a version folder of ``epoch=b`` that is
read only once committed, and a replayed batch finds its epoch already
committed and writes nothing; together with the stream checkpoint this
resumes after a stop from the last committed batch without loss or
duplicates. The hourly table is merge-on-read: the starting table plus
the change log, keeping the winning version of each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.joins import join_small
from velocast.operators.upsert import feed_versions, merge_versions
from velocast.sources import feed as FD
from velocast.sources.sinks import current_version, exists, publish

FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
UPLOAD_SCHEMA = "file_name string, batch_id long, first_received timestamp_ntz"
# Files of a micro-batch, so that each writes files of a useful size.
FILES_PER_BATCH = 1000


def _epoch_dir(base: str, epoch: int) -> str:
    return f"{base}/epoch={epoch:012d}"


def read_epochs(spark: SparkSession, base: str, schema) -> DataFrame:
    """Union of the committed version of every epoch under ``base``."""
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    sc = spark.sparkContext
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    folders = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("epoch="):
            v = current_version(spark, f"{base}/{name}")
            if v:
                folders.append(v)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


class FeedUpsert:
    """foreachBatch handler that logs the uploads, changes and rejects of a batch."""

    def __init__(self, out_dir: str, stations: DataFrame):
        self.out_dir = out_dir
        self.stations = stations

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        uploads = _epoch_dir(f"{self.out_dir}/uploads", epoch)
        if current_version(batch.sparkSession, uploads) is not None:
            return
        batch = batch.persist()
        try:
            classified = FD.classify_lines(batch)
            publish(FD.rejected_lines(classified), _epoch_dir(f"{self.out_dir}/quarantine", epoch))
            publish(feed_versions(FD.valid_readings(classified), self.stations),
                    _epoch_dir(f"{self.out_dir}/changes", epoch))
            publish(batch.groupBy("file_name", "batch_id").agg(F.min("received_at").alias("first_received")), uploads)
        finally:
            batch.unpersist()


def start_feed_stream(spark: SparkSession, source_dir: str, stations: DataFrame, out_dir: str,
                      files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    src = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        src.writeStream.foreachBatch(FeedUpsert(out_dir, stations))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/feed")
        .trigger(**trigger)
        .start()
    )


REJECT_SCHEMA = (
    "batch_id long, line_no int, reason string, station_id long, file_name string, received_at timestamp_ntz, line string"
)
CHANGE_SCHEMA = (
    "id long, ts timestamp_ntz, season string, holiday string, workingday string, weather string, "
    "temp double, temp_feel double, humidity double, windspeed double, demand double, station_id long, "
    "zone_id long, recorded_at timestamp_ntz, __source int, batch_id long, line_no int"
)


def counted_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Logged lines of the earliest upload of each file name among all committed batches."""
    uploads = read_epochs(spark, f"{out_dir}/uploads", UPLOAD_SCHEMA)
    return join_small(lines, FD.first_uploads(uploads), on="batch_id", how="left_semi")


def current_table(spark: SparkSession, start: DataFrame, out_dir: str) -> DataFrame:
    """The hourly table now: the starting table merged with every committed change that counts."""
    changes = read_epochs(spark, f"{out_dir}/changes", CHANGE_SCHEMA)
    return merge_versions(start, counted_lines(spark, changes, out_dir))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of the uploads that count, with their reason."""
    return counted_lines(spark, read_epochs(spark, f"{out_dir}/quarantine", REJECT_SCHEMA), out_dir)


def run_feed_upsert(spark: SparkSession, source_dir: str, start: DataFrame, stations: DataFrame,
                    out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream every available upload into the table and return the table after the stream."""
    start_feed_stream(spark, source_dir, stations, out_dir, files_per_batch).awaitTermination()
    return current_table(spark, start, out_dir)

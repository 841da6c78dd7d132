"""Writing result tables to shared storage.

Tables are Parquet folders. Two write styles are offered:

* plain writes (``save_table``, ``append_table``) for tables that are
  created once or only grow;
* published tables (``publish`` / ``read_published``): every write goes to a
  new version folder ``<base>/_v=<stamp>`` and readers take the newest
  version whose write committed (it holds ``_SUCCESS``). Writing again
  replaces what readers see without deleting anything, and a write that
  stopped half-way is never read, so a rerun after a stop leaves the same
  table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.versions import latest_per_key

VERSION_PREFIX = "_v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def save_table(df: DataFrame, path: str, if_exists: str = "error",
               partition_by: Sequence[str] = ()) -> str:
    """Store ``df`` as a new table; ``if_exists`` is 'error' or 'ignore'."""
    if if_exists not in ("error", "ignore"):
        raise ValueError("if_exists must be 'error' or 'ignore'")
    w = df.write.mode(if_exists)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> str:
    """Append rows, cast to the target ``schema`` when given (the table is created if absent)."""
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("append").parquet(path)
    return path


def backup_table(df: DataFrame, path: str) -> str:
    """Full snapshot of ``df`` into a new folder, taken before any change."""
    return save_table(df, path, "error")


def _stamp() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, base: str, partition_by: Sequence[str] = (), compression: str | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``base``; returns its folder."""
    path = f"{base.rstrip('/')}/{VERSION_PREFIX}{_stamp()}"
    w = df.write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=compression)
    return path


def publish_bucketed(df: DataFrame, base: str, key: str, partition_by: Sequence[str] = (), dealt: bool = False) -> DataFrame:
    """Publish ``df`` in buckets of ``key`` and return it: tables published so join on the key without a shuffle.

    There are as many buckets as the session has shuffle partitions. ``dealt`` says that ``df`` is read from a table
    with these buckets, so its rows needn't be moved again. The buckets are known to this session's catalog; the files are
    also a plain published table for ``read_published``.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"published_{uuid.uuid4().hex}"
    w = (df if dealt else df.repartition(buckets, key)).write.bucketBy(buckets, key).sortBy(key)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.option("path", f"{base.rstrip('/')}/{VERSION_PREFIX}{_stamp()}").format("parquet").saveAsTable(name)
    return spark.table(name)


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Folders of all committed versions at ``base``, oldest first."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                names.append(name)
    return [f"{base.rstrip('/')}/{name}" for name in sorted(names)]


def current_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed version at ``base``, or None."""
    return next(reversed(committed_versions(spark, base)), None)


def read_newest(spark: SparkSession, base: str, keys: Sequence[str]) -> DataFrame:
    """A table whose versions hold changed rows only: of each key, the row from the newest version that has it."""
    version = VERSION_PREFIX.rstrip("=")
    rows = spark.read.option("basePath", base).parquet(*committed_versions(spark, base))
    return latest_per_key(rows, keys, [F.col(version).desc()]).drop(version)


def read_published(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a published table (``schema`` fixes partition column types)."""
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def drop_table_columns(spark: SparkSession, base: str, cols: Sequence[str]) -> str:
    """Publish a new version of the table at ``base`` without ``cols``; nothing is written if they are gone already."""
    table = read_published(spark, base)
    if not set(cols) & set(table.columns):
        return current_version(spark, base)
    return publish(table.drop(*cols), base)

"""Session helpers: shared storage location and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every
    executor can reach them and they survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for job output"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared folder, e.g. ``<shared>/velocast/export``."""
    return "/".join([shared_dir(spark), "velocast", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions by value so Python workers need not import the package."""
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint directory at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back, so that later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, "steps", name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Python functions over Arrow batches, on workers that may not have this package installed."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import velocast

_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Spark hand this package to the workers of an application, once.

    Functions are then found by name there, so what modules cache outlives a task.
    """
    application = spark.sparkContext.applicationId
    if application in _SENT:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(velocast.__file__)))
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())  # Spark removes it when the application ends
    shutil.copytree(os.path.join(root, "velocast"), os.path.join(folder, "package", "velocast"),
                    ignore=shutil.ignore_patterns("__pycache__"))
    spark.sparkContext.addPyFile(
        shutil.make_archive(os.path.join(folder, "velocast_package"), "zip", os.path.join(folder, "package")))
    _SENT.add(application)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    send_package(df.sparkSession)
    return df.mapInArrow(run, schema)

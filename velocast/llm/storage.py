"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Later steps read the files instead of computing ``df`` again, also after
    executors were lost.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def joined_to_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with an aggregate of their own ``keys``.

    The aggregate is stored first. Spark deals a hot key of a join out to several tasks only if
    both sides come straight from files or a shuffle, which an aggregate in the same plan prevents.
    """
    return rows.join(stored(summary, "key_summary"), keys)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")

"""Loading CSV files of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.sources.tables import RECORD_SCHEMA


def load_csv(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA, header: bool = True,
             mode: str = "FAILFAST") -> DataFrame:
    """Positional load into a declared schema; empty fields become null.

    Quoted fields may hold commas, doubled quotes and line breaks. With
    ``header``, the first line of every file is left out.

    ``mode`` is Spark's CSV parse mode: FAILFAST ends the load at a bad value,
    PERMISSIVE makes it null, DROPMALFORMED leaves its line out.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", mode)
        .option("multiLine", True)
        .option("escape", '"')
        .option("columnPruning", False)  # records with missing or extra fields are found whatever is selected
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


# Types tried for a column, narrowest first; text is what remains.
INFERRED_TYPES = ["bigint", "double", "timestamp_ntz"]


def load_csv_inferred(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Load CSV files by position, with column types inferred from all values.

    Lines that repeat ``names`` are headers and are left out, wherever they
    stand, so files without a header keep their first line. A column gets the
    first type that all its values fit; an empty column is text.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    header = F.lit(True)
    for n in names:
        header = header & F.col(n).eqNullSafe(F.lit(n))
    rows = spark.read.schema(schema).csv(path).select(*names).where(~header)
    fits = rows.agg(*[
        (F.count(n) == F.count(F.col(n).try_cast(t))).alias(f"{i}_{t}")
        for i, n in enumerate(names) for t in INFERRED_TYPES
    ], *[F.count(n).alias(f"{i}") for i, n in enumerate(names)]).first()
    kinds = [next((t for t in INFERRED_TYPES if fits[f"{i}"] and fits[f"{i}_{t}"]), "string") for i in range(len(names))]
    return rows.select(*[F.col(n).cast(kind).alias(n) for n, kind in zip(names, kinds)])

"""Cleaning and profiling of the hourly readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.sources.tables import RECORD_COLUMNS, TEXT_COLUMNS

# Spark type names reported by the profile; both timestamp flavours are timestamps.
_TYPE_NAMES = {"timestamp_ntz": "timestamp"}


def type_name(dtype) -> str:
    name = dtype.simpleString()
    return _TYPE_NAMES.get(name, name)


def profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its type and number of non-null values.

    One aggregate pass computes every count; the single result row is then
    turned into one row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows").alias("rows")).select(
        "e.column_name", "e.data_type", "e.non_null", "rows"
    )


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not null and, for text, not the empty string."""
    cond = F.col(col).isNotNull()
    if df.schema[col].dataType.simpleString() == "string":
        cond = cond & (F.col(col) != "")
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop a row if any of ``cols`` (all columns by default) is null."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def complete_records(df: DataFrame) -> DataFrame:
    """Rows whose eleven record fields are present and whose text fields are non-empty."""
    cond = None
    for c in RECORD_COLUMNS:
        term = F.col(c).isNotNull()
        if c in TEXT_COLUMNS:
            term = term & (F.col(c) != "")
        cond = term if cond is None else cond & term
    return df.where(cond)


def clean_complete_rows(current: DataFrame) -> DataFrame:
    """The cleaned analysis input: complete current readings, one row per id.

    Current readings already hold one row per id, and ``id`` is one of the
    record fields, so whole-record repeats cannot remain and no second
    shuffle is spent removing them. Use ``drop_duplicate_records`` on input
    that is not keyed by id.
    """
    return complete_records(current).select(*RECORD_COLUMNS)


def drop_duplicate_records(df: DataFrame) -> DataFrame:
    """Whole-record repeats over the eleven record fields appear once."""
    return df.select(*RECORD_COLUMNS).dropDuplicates(RECORD_COLUMNS)


def cleaning_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row count and per-column non-null counts before and after cleaning."""
    b = profile(before.select(*RECORD_COLUMNS)).withColumn("stage", F.lit("before"))
    a = profile(after.select(*RECORD_COLUMNS)).withColumn("stage", F.lit("after"))
    return b.unionByName(a).select("stage", "column_name", "data_type", "non_null", "rows")


def table_extent(df: DataFrame) -> DataFrame:
    """Row and id counts and the extent of ts, demand and recorded_at; one row."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"),
        F.min("recorded_at").alias("min_recorded_at"),
        F.max("recorded_at").alias("max_recorded_at"),
    )


def duplicate_ids(df: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """Ids stored in more than one row, with copies, distinct versions and whether rows differ.

    Rows of an id are all identical exactly when the smallest and the
    largest whole row agree (null fields compare equal), so no pairs of
    rows are ever formed.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return out.where(F.col("copies") > 1).select(
        key, "copies", "versions", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing")
    )


def first_rows(current: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` readings by ts (nulls last) then id; a distributed take-ordered."""
    return current.select(*RECORD_COLUMNS).orderBy(F.col("ts").asc_nulls_last(), F.col("id").asc()).limit(n)

"""Calendar parts of a wall-clock timestamp.

All parts are computed from the date and hour fields of the value itself,
so they do not depend on the session time zone or the JVM locale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full English weekday names in Spark's dayofweek order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def weekday_name(ts) -> Column:
    """Full English weekday of the date of ``ts`` (Monday ... Sunday)."""
    return F.element_at(_names(WEEKDAY_NAMES), F.dayofweek(F.to_date(_col(ts))))


def month_name(ts) -> Column:
    """Full English month name of ``ts`` (January ... December)."""
    return F.element_at(_names(MONTH_NAMES), F.month(F.to_date(_col(ts))))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def hour_number(ts) -> Column:
    """Hour of day as two digits, '00' to '23'."""
    return _two_digits(F.hour(_col(ts)))


def month_number(ts) -> Column:
    """Month as two digits, '01' to '12'."""
    return _two_digits(F.month(_col(ts)))


def weekday_number(ts) -> Column:
    """Weekday as one digit, '0' (Sunday) to '6' (Saturday)."""
    return (F.dayofweek(F.to_date(_col(ts))) - 1).cast("string")


def monday_week(ts) -> Column:
    """Monday-based week number as two digits.

    With m the first Monday on or after the date of ``ts`` (possibly in the
    next year), the week number is floor((day-of-year of m + 6) / 7).
    """
    m = F.next_day(F.date_sub(F.to_date(_col(ts)), 1), "Mon")
    return _two_digits(F.floor((F.dayofyear(m) + 6) / 7))


def week_end(ts) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds the date of ``ts``."""
    return F.next_day(F.date_sub(F.to_date(_col(ts)), 1), "Sun")


def _ts_literal(df: DataFrame, ts: str, value: _dt.datetime) -> Column:
    dtype = df.schema[ts].dataType.simpleString()
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast(dtype if dtype in ("timestamp", "timestamp_ntz") else "timestamp_ntz")


def in_year(df: DataFrame, year: int, ts: str = "ts") -> Column:
    """Half-open range [Jan 1 of ``year``, Jan 1 of the next year) on ``ts``.

    Written as a range, not ``year(ts) = y``, so both bounds reach the
    Parquet scan as pushed filters and year partitions can be pruned.
    """
    lo = _ts_literal(df, ts, _dt.datetime(year, 1, 1))
    hi = _ts_literal(df, ts, _dt.datetime(year + 1, 1, 1))
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def filter_year(df: DataFrame, year: int, ts: str = "ts", partition: str = "year") -> DataFrame:
    """Rows whose ``ts`` lies in ``year``; rows with null ``ts`` are dropped.

    When the table carries a ``year`` partition column (stored tables written
    partitioned by year), it is tested too, so only that year's folders are read.
    """
    if partition in df.columns:
        df = df.where(F.col(partition) == year)
    return df.where(in_year(df, year, ts))


def parse_timestamp(text, strict: bool = False) -> Column:
    """Text to a wall-clock timestamp; bad text gives null unless ``strict``."""
    c = _col(text)
    return c.cast("timestamp_ntz") if strict else c.try_cast("timestamp_ntz")


def hour_count(ts) -> Column:
    """Whole hours of wall-clock time from 1970 to ``ts``; every day has 24, whatever the session's time zone."""
    return F.date_diff(F.to_date(_col(ts)), F.lit("1970-01-01")) * 24 + F.hour(_col(ts))


def hour_start(count) -> Column:
    """The wall-clock time at which the hour with this ``hour_count`` begins."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=_col(count))

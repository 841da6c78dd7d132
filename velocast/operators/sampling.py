"""Exact-size seeded samples and splits without a global sort.

Rows are ordered by a seeded 64-bit hash of their unique key (ties broken
by the key), and the first ``k`` rows in that order are chosen. The last of them is found
without sorting the table: a histogram of the hashes' leading bits shows which part of
their range holds it, the next one divides that part, and so on until the part has few
rows. Every pass reads the keys only and returns ``2**STEP_BITS`` counts at most.
Rows up to that one are then chosen by a plain comparison.

The hash depends only on the seed and the key, so the chosen rows do not
depend on how the input is split into files or partitions, no key is
favoured, and different seeds give independent draws. The input is read
several times: give a stored table, not a plan that is costly to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP_BITS = 10
# A part of the hashes' range with so few rows is read as it is.
FEW_ROWS = 1000


def first_k(df: DataFrame, key: str, seed: int, size: Callable[[int], int]) -> Column:
    """Whether a row is among the first ``size(n)`` of all ``n`` rows in seeded hash order.

    ``key`` must be unique.
    """
    place = F.xxhash64(F.lit(int(seed)).cast("long"), F.col(key))
    left = df.count()
    k = int(size(left))
    if k <= 0 or k >= left:
        return F.lit(k > 0)
    # Without its sign, a hash has the order of its bits.
    rows, bits = df.select(place.alias("place"), place.bitwiseXOR(F.lit(-2**63)).alias("bits"), key), 64
    while left > FEW_ROWS and bits:
        step = min(STEP_BITS, bits)
        bits -= step
        part = F.shiftrightunsigned("bits", bits).bitwiseAND((1 << step) - 1)
        counts = dict(rows.groupBy(part.alias("part")).count().collect())
        for own in sorted(counts):
            if k <= counts[own]:
                break
            k -= counts[own]
        left = counts[own]
        rows = rows.where(part == own)
    last = rows.orderBy("place", key).offset(k - 1).first()
    return (place < last["place"]) | ((place == last["place"]) & (F.col(key) <= F.lit(last[key])))


def sample_exact(df: DataFrame, key: str, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Exactly floor(fraction * n) rows, without replacement, chosen by seeded hash."""
    return df.where(first_k(df, key, seed, lambda n: math.floor(fraction * n)))


def half_sample(df: DataFrame, key: str = "id", seed: int = 0) -> DataFrame:
    """Exactly floor(n / 2) rows (integer division, as the backups do)."""
    return df.where(first_k(df, key, seed, lambda n: n // 2))


def train_test_split(df: DataFrame, key: str = "id", test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows 'test' (double product), the rest 'train'."""
    return df.withColumn("split", F.when(first_k(df, key, seed, lambda n: math.ceil(test_size * n)), "test").otherwise("train"))


def sampled_backups(df: DataFrame, key: str, column_sets: list[list[str]], seed: int = 0) -> list[DataFrame]:
    """Independent half-size samples, one per column set, each with its own seed."""
    return [half_sample(df, key, seed + i).select(*cols) for i, cols in enumerate(column_sets)]

"""Connected components and pairwise comparison of groups, without large tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import joined_to_summary, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach, for edges ``a, b`` of long ids.

    Alternates large-star and small-star steps until nothing changes; every step
    is a partial aggregation and an equi-join, so a node with very many edges
    is summed up before the shuffle and its join can be split. Returns
    ``node, component`` for the nodes that an edge joins to another node; an
    edge from a node to itself counts for nothing.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = joined_to_summary(both, least, ["node"]).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = stored(large.where("node <> to").distinct(), "large_star")
        least = stored(large.groupBy("node").agg(F.min("to").alias("least")), "least_links")
        small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stored(small.union(least).distinct(), "small_star")
    return links.select("node", F.col("to").alias("component"))


def comparison_blocks(rows: DataFrame, keys: list[str], row_id: str, block_rows: int) -> DataFrame:
    """Deal out rows so that every two rows with equal ``keys`` meet in some task.

    Keys of a single row are left out. A key with more than ``block_rows`` rows is
    split into blocks, and each two of its blocks meet in a group of their own,
    so no group exceeds two blocks. Adds ``_left``, ``_right`` (the group's blocks) and
    ``_own`` (the row's block), and sorts each partition by group.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (joined_to_summary(rows, sizes, keys)
             .withColumn("_own", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
             .withColumn("_with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("_left", F.least("_own", "_with")).withColumn("_right", F.greatest("_own", "_with"))
             .drop("_n", "_with"))
    group = [*keys, "_left", "_right"]
    return dealt.repartition(*group).sortWithinPartitions(*group)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``keys``, with the bounds of the groups of two or more rows."""
    rest = None

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        return np.array([0, *(np.flatnonzero(new) + 1), table.num_rows])

    def several(at: np.ndarray) -> np.ndarray:
        pairs = np.stack([at[:-1], at[1:]], axis=1)
        return pairs[pairs[:, 1] - pairs[:, 0] > 1]

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        at = bounds(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), several(at[:-1])
        rest = table.slice(at[-2])
    if rest is not None:
        yield rest, several(np.array([0, rest.num_rows]))


def least_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through a symmetric matrix of links, itself included."""
    label = ids.copy()
    highest = np.iinfo(ids.dtype).max
    while True:
        least = np.minimum(label, np.where(linked, label, highest).min(axis=1))
        if (least == label).all():
            return label
        label = least

"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots, in order. It is posted in the
inverted files of these pivots with its place in the order. A search reads the files
of the query's own nearest pivots, ranks the posted vectors by the footrule distance of
the two orders, and reranks the best tenth by exact distance. Vectors are indexed in
blocks, and every block of queries meets every block of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.components import whole_groups
from velocast.llm.embedding_dedup import usable
from velocast.llm.storage import table
from velocast.llm.tasks import map_batches

NEIGHBOURS = 10
PIVOTS = 512
PLACES = 128
RERANKED = 0.1
VECTOR_BLOCK, QUERY_BLOCK = 16384, 2048
QUERY_EVERY = 100


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :places]


class PermutationIndex:
    """Pivot inverted files over one block of vectors, which are in the order of their ids."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, places: int = PLACES):
        self.vectors, self.pivots = vectors, pivots
        self.places = min(places, len(pivots))
        order = nearest_pivots(vectors, pivots, self.places)
        row, place = np.divmod(np.argsort(order, axis=None, kind="stable"), self.places)
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))
        self.files = list(zip(np.split(row, ends[:-1]), np.split(place, ends[:-1])))

    def search(self, query: np.ndarray, wanted: int, reranked: float = RERANKED) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the nearest ``wanted`` among the share ``reranked`` that comes first by footrule.

        A pivot outside one of the two orders counts as at its end, so the footrule
        distance falls by twice what a shared pivot is ahead of the end in both.
        """
        ahead = np.zeros(len(self.vectors), dtype=np.int64)
        for own, pivot in enumerate(nearest_pivots(query[None], self.pivots, self.places)[0]):
            row, place = self.files[pivot]
            ahead[row] += self.places - np.maximum(place, own)
        size = min(len(ahead), max(10 * wanted, int(np.ceil(reranked * len(ahead)))))
        best = np.sort(np.argsort(-ahead, kind="stable")[:size])
        distance = np.sqrt(((self.vectors[best] - query) ** 2).sum(axis=1))
        nearest = np.argsort(distance, kind="stable")[:wanted]
        return best[nearest], distance[nearest]


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Nearest ``neighbours`` of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; a query isn't its own neighbour.
    Vectors that are null, empty, zero or hold null or non-finite components take no part, and only
    vectors of a query's length are near it. Equal distances are ranked by ``vec_id``. Other columns are
    ignored. The pivots are 512 of the vectors of each length, those whose ids come first by hash.
    """

    def sound(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
            "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("size"))

    vectors, queries = sound(vectors), sound(queries)
    counts = {r["size"]: r["n"] for r in vectors.groupBy("size").agg(F.count("*").alias("n")).collect()}
    asked = queries.count()
    pivots = {}
    for size in counts:
        rows = vectors.where(F.col("size") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
        pivots[size] = np.unique(np.array([r["embedding"] for r in rows]), axis=0)
    vector_blocks = -(-max(counts.values(), default=1) // VECTOR_BLOCK)
    query_blocks = max(1, -(-asked // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    both = (dealt(vectors, "block", vector_blocks, "asked", query_blocks).withColumn("is_query", F.lit(0))
            .unionByName(dealt(queries, "asked", query_blocks, "block", vector_blocks).withColumn("is_query", F.lit(1))))
    keys = ["size", "block", "asked"]
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)

    def find(batches):
        for rows, groups in whole_groups(batches, keys):
            ids, is_query = rows.column("vec_id").to_numpy(), rows.column("is_query").to_numpy()
            for start, stop in groups:
                first_query = start + int(np.searchsorted(is_query[start:stop], 1))
                if first_query in (start, stop):
                    continue
                size = rows.column("size")[start].as_py()
                values = rows.column("embedding").slice(start, stop - start).combine_chunks().flatten().to_numpy()
                values = values.reshape(-1, size)
                index = PermutationIndex(values[:first_query - start], sent.value[size])
                out = []
                for k in range(first_query, stop):
                    row, distance = index.search(values[k - start], neighbours + 1)
                    found = ids[start + row]
                    other = found != ids[k]
                    out.append((np.full(other.sum(), ids[k]), found[other], distance[other]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    placed = both.repartition(*keys).sortWithinPartitions(*keys, "is_query", "vec_id")
    found = map_batches(placed, find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, among all."""
    rows = table(spark, sf_dir, "embeddings")
    return search(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))

"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by fast Hadamard transforms with random signs; the nearest
signed axis is the hash. Three hashes make a bucket, and multiprobe also posts
each vector to the buckets of the next-nearest axes. Vectors that share a bucket are
candidates, and exact cosines decide. With 4 tables and 8 buckets a table,
999 of 1,000 pairs at a cosine of 0.93 in 64 dimensions share a bucket, and
nearly all closer ones.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.components import comparison_blocks, connected_components, least_reachable, whole_groups
from velocast.llm.storage import joined_to_summary, stored, table
from velocast.llm.tasks import map_batches

MIN_COSINE = 0.93
TABLES, HASHES, PROBES = 4, 3, 8
BLOCK_ROWS = 1024
_AXES = 3


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; rows are padded to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for row in signs:
        turned *= row
        step = 1
        while step < width:
            pairs = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), width)
            step *= 2
        turned /= np.sqrt(width)
    return turned


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Buckets of unit vectors, ``TABLES * PROBES`` for each; those of a table come together."""
    found = []
    for number in range(TABLES):
        axes, losses = [], []
        for k in range(HASHES):
            turned = rotate(vectors, number * HASHES + k)
            signed = np.concatenate([turned, -turned], axis=1)
            order = np.argsort(-signed, axis=1, kind="stable")[:, :_AXES]
            value = np.take_along_axis(signed, order, axis=1)
            axes.append(order)
            losses.append((value[:, :1] - value) ** 2)
        base = 2 * turned.shape[1]
        choices = list(product(range(axes[0].shape[1]), repeat=HASHES))
        loss = np.stack([sum(losses[k][:, c[k]] for k in range(HASHES)) for c in choices], axis=1)
        code = np.stack([sum(axes[k][:, c[k]] * base**k for k in range(HASHES)) for c in choices], axis=1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        found.append(np.take_along_axis(code, best, axis=1) * TABLES + number)
    return np.concatenate(found, axis=1)


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column of one length, scaled to length one in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: str) -> F.Column:
    """Whether a vector is neither null, empty nor zero, and all its components are finite numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def posted(classes: DataFrame) -> DataFrame:
    """Add ``buckets`` to distinct vectors ``label, embedding, node, copies, size``."""
    names = ["label", "embedding", "node", "copies", "size"]

    def post(batches):
        for batch in batches:
            size = batch.column("size").to_numpy()
            for width in np.unique(size):
                own = batch.take(pa.array(np.flatnonzero(size == width)))
                found = buckets(unit_vectors(own.column("embedding")))
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(n) for n in names), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                    [*names, "buckets"])

    return map_batches(classes.select(*names), post,
                       "label int, embedding array<double>, node long, copies long, size int, buckets array<long>")


def link(classes: DataFrame) -> DataFrame:
    """Links between distinct vectors of equal label: ``node, n_links, least``, several rows for a node.

    ``n_links`` sums to the vectors linked with a node, copies included; each pair counts
    only in the first bucket that it shares. ``least`` is the smallest node
    that the links of one group of rows lead to.
    """

    def share_earlier(codes: np.ndarray, bucket: int) -> np.ndarray:
        """Which rows have a bucket in common that comes before ``bucket``."""
        values, place = np.unique(np.where(codes < bucket, codes, -1), return_inverse=True)
        held = np.zeros((len(codes), len(values)), dtype=np.float32)
        np.put_along_axis(held, place.reshape(codes.shape), 1, axis=1)
        held[:, values < 0] = 0
        return held @ held.T > 0

    def compare(batches):
        for rows, groups in whole_groups(batches, ["label", "size", "bucket", "_left", "_right"]):
            node, copies, own, bucket = (rows.column(c).to_numpy() for c in ("node", "copies", "_own", "bucket"))
            every = rows.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            split = rows.column("_left").to_numpy() != rows.column("_right").to_numpy()
            out = []
            for start, stop in groups:
                vectors = unit_vectors(rows.column("embedding").slice(start, stop - start))
                linked = vectors @ vectors.T >= MIN_COSINE
                np.fill_diagonal(linked, False)
                if split[start]:
                    linked &= own[start:stop, None] != own[None, start:stop]
                if linked.any():
                    fresh = linked & ~share_earlier(every[start:stop], bucket[start])
                    out.append((node[start:stop], fresh @ copies[start:stop], least_reachable(linked, node[start:stop])))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["node", "n_links", "least"])

    bucket = F.explode(F.array_distinct("buckets")).alias("bucket")
    keys = ["label", "size", "bucket"]
    places = classes.select("label", "size", bucket, "node")
    shared = joined_to_summary(places, places.groupBy(*keys).count().where("count > 1").drop("count"), keys)
    candidates = shared.join(classes.select("node", "copies", "embedding", "buckets"), "node")
    return map_batches(
        comparison_blocks(candidates, keys, "node", BLOCK_ROWS), compare, "node long, n_links long, least long")


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels, for ``vec_id, embedding, label``.

    Returns for every row with an id ``vec_id``; ``n_links``, the number of other vectors with a cosine of at least
    0.93; ``component_id``, the smallest ``vec_id`` reachable by links; and
    ``kept``, whether that is the row's own. Equal vectors are compared once.
    A row is alone if its label is null, or its vector is null, empty, zero or
    has null or non-finite components. Vectors of different lengths aren't linked.
    Other columns are ignored.
    """
    rows = embeddings.where("vec_id is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("int").alias("label"))
    comparable = F.col("label").isNotNull() & usable("embedding")
    sound = rows.where(comparable).withColumn("size", F.size("embedding"))
    equal = ["label", "size", "embedding"]
    distinct = sound.groupBy(*equal).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = stored(posted(distinct), "vectors")
    links = stored(link(classes), "vector_links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("linked"))
    named = (classes.join(counted, "node", "left").join(groups, "node", "left")
             .select(*equal, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    members = sound.join(named, equal).select("vec_id", "n_links", "component_id")
    alone = rows.where(~comparable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))
    return members.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(table(spark, sf_dir, "embeddings"))

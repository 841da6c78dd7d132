"""Ranked lexical search of many queries at once, with the sums that queries share computed once.

Queries that ask for the same words need the same partial sums of scores. Sets of terms
that several queries share are mined first: in queries whose terms stand in the order of their popularity,
neighbours that occur side by side more than once become a node, round after round, so a node
may hold other nodes. Over a slice of the documents, the score sums of each node are materialised once,
from those of its two parts. A query's scores are the sums of the few nodes that are left of it.

Documents are read twice for each block of queries: once to count terms, and once as stored term counts, for the scores.
Every task returns its own best documents for each query; Spark ranks those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.storage import stored, table
from velocast.llm.tasks import map_batches

RANKED = 50
# Queries are answered in blocks of about so many terms, which bounds what the driver and each task hold.
BLOCK_TERMS = 100_000
# Score sums held at a time: nodes times documents.
SLICE_SUMS = 4_000_000
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any non-ASCII characters of a whole text, with only A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split(b" ") if text else []


class SharedSums:
    """A plan that adds up the terms of all queries, and each set of terms that queries share only once.

    Nodes below ``terms`` are single terms. ``rounds`` lists the nodes made in each round by their two parts, which
    are of earlier rounds, and ``left`` the nodes whose sum is a query's score.
    """

    def __init__(self, queries: list[list[int]], terms: int):
        popular = Counter(t for query in queries for t in query)
        self.left = [sorted(query, key=lambda t: (-popular[t], t)) for query in queries]
        self.terms, self.nodes, self.rounds = terms, terms, []
        while True:
            pairs = Counter(pair for query in self.left for pair in zip(query, query[1:]))
            made: dict[tuple[int, int], int] = {}
            self.left = [self._joined(query, pairs, made) for query in self.left]
            if not made:
                break
            self.rounds.append(np.array(list(made)))

    def _joined(self, query: list[int], pairs: Counter, made: dict[tuple[int, int], int]) -> list[int]:
        out, i = [], 0
        while i < len(query):
            pair = tuple(query[i:i + 2])
            # A pair gives way to a more popular one that begins at its second part.
            if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(query[i + 1:i + 3])]:
                if pair not in made:
                    made[pair] = self.nodes
                    self.nodes += 1
                out.append(made[pair])
                i += 2
            else:
                out.append(query[i])
                i += 1
        return out

    def scores(self, sums: np.ndarray) -> Iterator[np.ndarray]:
        """Scores of each query over some documents; ``sums`` has a row for each node, of which the terms' are filled."""
        at = self.terms
        for parts in self.rounds:
            np.add(sums[parts[:, 0]], sums[parts[:, 1]], out=sums[at:at + len(parts)])
            at += len(parts)
        for nodes in self.left:
            yield sums[nodes].sum(axis=0)


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, ``n`` terms with repeats, and the numbers and counts of those in ``numbers``."""
    sent = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        number = sent.value.get
        for batch in batches:
            lengths, found, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                own = [t for t in terms(text.as_py()) if t]
                for term, n in Counter(own).items():
                    if (k := number(term)) is not None:
                        found.append(k)
                        times.append(n)
                lengths.append(len(own))
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                  names=["doc_id", "n", "terms", "times"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), count,
                       "doc_id long, n long, terms array<int>, times array<int>")


def best(rows: DataFrame, wanted: int, *keys: str) -> DataFrame:
    """The ``wanted`` highest scores for equal ``keys``, ties by ``doc_id``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _best_of(scores: np.ndarray, ids: np.ndarray, without_id: np.ndarray, wanted: int) -> np.ndarray:
    return np.lexsort((ids, without_id, -scores))[:wanted]


def search_block(documents: DataFrame, queries: dict[object, list[bytes]], ranked: int) -> DataFrame:
    """The best documents of each task for every query: ``query`` (its place in ``queries``), ``doc_id, score``."""
    numbers = {t: i for i, t in enumerate(sorted({t for own in queries.values() for t in own}))}
    counts = stored(term_counts(documents, numbers), "term_counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(numbers), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term at most
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(df) + 1))) for df in holding],
                       dtype=np.int64)
    plan = SharedSums([[numbers[t] for t in own] for own in queries.values()], len(numbers))
    sent = documents.sparkSession.sparkContext.broadcast((plan, weights))
    n_documents, n_terms = total["documents"], max(1, total["terms"])

    def score(batches):
        plan, weights = sent.value
        rows = max(1, SLICE_SUMS // max(1, plan.nodes))
        sums = np.zeros((plan.nodes, rows), dtype=np.int64)
        top = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)] * len(plan.left)
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            found, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            document = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
            length = 50 + 50 * batch.column("n").to_numpy() * n_documents // n_terms
            times = times.astype(np.int64)
            sums[:plan.terms] = 0
            sums[found, document] = weights[found] * (1_000_000_000 * times // (1000 * times + 20 * length[document]))
            without_id = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            for k, scores in enumerate(plan.scores(sums[:, :batch.num_rows])):
                have = top[k]
                least = max(1, have[0][-1]) if len(have[0]) == ranked else 1
                new = np.flatnonzero(scores >= least)
                if len(new):
                    have = [np.concatenate(x) for x in zip(have, (scores[new], ids[new], without_id[new]))]
                    kept = _best_of(*have, ranked)
                    top[k] = tuple(x[kept] for x in have)
        for k, (scores, ids, without_id) in enumerate(top):
            if len(scores):
                yield pa.record_batch([pa.array(np.full(len(ids), k)), pa.array(ids, mask=without_id), pa.array(scores)],
                                      names=["query", "doc_id", "score"])

    return map_batches(counts, score, "query long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, ranked: int = RANKED) -> DataFrame:
    """The ``ranked`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. A term's
    weight falls with the share of documents that hold it and its part of a score rises with its count in the document,
    more slowly in long ones. All but the weights is integer arithmetic, so scores don't depend on the order of sums.
    Only scores above 0 are returned; equal ones are ranked by ``doc_id``, those without one last. A null text
    has no terms. Rows that repeat an ``item_id`` are one item with the terms of all; each row of ``documents``
    is a document of its own.
    """
    spark = documents.sparkSession

    def item_terms(batches):
        for batch in batches:
            pairs = [(i, t) for i, text in enumerate(batch.column("text").to_pylist()) for t in {*terms(text)} if t]
            at = pa.array([i for i, _ in pairs], pa.int64())
            yield pa.record_batch([batch.column("item_id").take(at), pa.array([t for _, t in pairs], pa.binary())],
                                  names=["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    wanted = stored(map_batches(items.select("item_id", "text"), item_terms, f"item_id {id_type}, term binary").distinct(),
                    "item_terms")
    blocks = max(1, math.ceil(wanted.count() / BLOCK_TERMS))
    found = None
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        queries: dict[object, list[bytes]] = {}
        for item, term in own.orderBy("item_id", "term").collect():
            queries.setdefault(item, []).append(bytes(term))
        names = spark.createDataFrame(list(enumerate(queries)), f"query long, item_id {id_type}")
        rows = search_block(documents, queries, ranked).withColumn("part", F.spark_partition_id() % 64)
        # First among some tasks each, so that no task ranks what all others return.
        rows = best(best(rows, ranked, "query", "part").drop("rank", "part"), ranked, "query")
        rows = rows.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = rows if found is None else found.union(rows)
    return found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))

"""Language identification with n-gram filters that hold a bit for each language.

A Bloom filter per language knows the frequent letter n-grams of its training
texts. The filters are bit-sliced: they share one table whose entries hold a bit
for each language, so looking up an n-gram gives all languages that contain it at
once. A text's n-grams are counted per language, the counts corrected for the
hits that each filter gives by chance, and the language with most remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.storage import table
from velocast.llm.tasks import map_batches

GRAM_BYTES = 5
SLOT_BITS = 20
HASHES = 3
# The model learns from about this many texts of each language, chosen by a hash of their id.
TRAINING_TEXTS = 4000
# An n-gram belongs to a language if it makes up at least this share of the language's n-grams.
MIN_SHARE = 5e-6
UNDETERMINED = "und"
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def grams(text: str) -> np.ndarray:
    """All byte n-grams of a lower-cased whole text, as numbers; texts shorter than one give none."""
    data = text.lower().encode() + bytes(8 - GRAM_BYTES)
    if len(data) < 8:
        return np.zeros(0, dtype=np.uint64)
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) & np.uint64((1 << 8 * GRAM_BYTES) - 1)


def slots(found: np.ndarray) -> list[np.ndarray]:
    """Places of n-grams in the shared table, one array for each hash."""
    return [found * np.uint64(m) >> np.uint64(64 - SLOT_BITS) for m in _MULTIPLIERS[:HASHES]]


@dataclass
class LanguageFilters:
    """The shared table, in layers of 64 languages.

    ``masks[k // 64, slot]`` has bit ``k % 64`` set if the filter of ``languages[k]`` has the slot.
    """

    languages: list[str]
    masks: np.ndarray

    def chance(self) -> np.ndarray:
        """How often each language's filter holds an n-gram that was never added."""
        return np.array([np.count_nonzero(self.masks[k // 64] & np.uint64(1 << k % 64)) / self.masks.shape[1]
                         for k in range(len(self.languages))]) ** HASHES

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        """Language and share of the text's n-grams that it explains, from 0 to 1."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found = grams(text)
        hits = np.zeros(len(self.languages))
        for i in range(0, len(found), 1 << 16):
            places = slots(found[i:i + (1 << 16)])
            held = [np.bitwise_and.reduce([layer[s] for s in places]) for layer in self.masks]
            for k in range(len(hits)):
                hits[k] += np.count_nonzero(held[k // 64] & np.uint64(1 << k % 64))
        share = np.clip((hits / max(1, len(found)) - chance) / (1 - chance + 1e-12), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def fit(texts: DataFrame) -> LanguageFilters:
    """Learn from ``doc_id, text, lang``; rows with a null text or language teach nothing.

    Languages are in the order of their frequency, so ties go to the more frequent one.
    An empty table gives filters that know no language.
    """
    known = texts.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in counts]
    if not languages:
        return LanguageFilters([], np.zeros((0, 1 << SLOT_BITS), dtype=np.uint64))
    number = {name: k for k, name in enumerate(languages)}
    chosen = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, TRAINING_TEXTS / r["count"]))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < chosen[F.col("lang")])

    def count(batches):
        for batch in batches:
            names = np.array([number[x] for x in batch.column("lang").to_pylist()])
            texts = batch.column("text").to_pylist()
            for k in np.unique(names):
                every = [grams(texts[i]) for i in np.flatnonzero(names == k)]
                found, times = np.unique(np.concatenate(every), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(found), k, dtype=np.int32)), pa.array(found.view(np.int64)),
                                       pa.array(times)], names=["language", "gram", "n"])

    counted = map_batches(sample.select("text", "lang"), count, "language int, gram long, n long")
    summed = counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    frequent = summed.join(F.broadcast(totals), "language").where(F.col("n") >= MIN_SHARE * F.col("total"))

    def place(batches):
        for batch in batches:
            language = batch.column("language").to_numpy()
            bit = np.uint64(1) << (language % 64).astype(np.uint64)
            for at in slots(batch.column("gram").to_numpy().view(np.uint64)):
                yield pa.record_batch([pa.array(language // 64), pa.array(at.astype(np.int32)), pa.array(bit.view(np.int64))],
                                      names=["layer", "slot", "mask"])

    # One row at most for each of the table's slots in each layer.
    rows = (map_batches(frequent.select("language", "gram"), place, "layer int, slot int, mask long")
            .groupBy("layer", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), dtype=np.uint64)
    masks[rows["layer"].to_numpy(), rows["slot"].to_numpy()] = rows["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return LanguageFilters(languages, masks)


def identify(documents: DataFrame, model: LanguageFilters, kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every whole text: the columns ``kept``, then ``lang_pred, score``.

    A text that is null or has no letter is ``und`` with score 0. The score is
    the share of the text's n-grams that the language explains. Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast((model, model.chance()))

    def run(batches):
        filters, chance = sent.value
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                found = [filters.predict(text, chance) for text in part.column("text").to_pylist()]
                yield pa.record_batch([*(part.column(name) for name in kept), pa.array([x[0] for x in found], pa.string()),
                                       pa.array([x[1] for x in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema)
    return map_batches(documents.select(*dict.fromkeys([*kept, "text"])), run, f"{schema}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of documents that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn languages from three quarters of the documents and identify that of every one."""
    documents = table(spark, sf_dir, "documents")
    found = identify(documents, fit(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one returns packed token pieces.
From the first stage on, every document has an id of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm import language_id, line_dedup, packing, quality, simhash
from velocast.llm.storage import stored, table

# A document stays if its language explains at least this share of its letter n-grams.
MIN_LANGUAGE_SCORE = 0.2
# With fewer n-grams, a name or a number alone can hide a known language, so the document stays.
JUDGED_GRAMS = 200

# The columns that stages read or write.
OWN_COLUMNS = ("doc_id", "text", "lang", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_others(stage: Stage) -> Stage:
    """Carry all other columns of the documents past ``stage`` in one struct, so that their names never meet those it makes."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        own = [c for c in docs.columns if c in OWN_COLUMNS]
        kept = stage(spark, docs.select(*own, F.struct(*others).alias("others")), sf_dir)
        return kept.select(*(F.col("others")[c].alias(c) if c in others else c for c in docs.columns))

    return run_stage


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that repeat both id and text.

    A text without an id, or with the id of another text, gets a negative id made of its id and text.
    """
    made = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-2**63))
    before = F.lag("made").over(Window.partitionBy("doc_id").orderBy("made"))
    rows = docs.withColumn("made", made).withColumn("doc_id", F.coalesce("doc_id", "made"))
    rows = rows.withColumn("before", before).where("before is null or before <> made")
    own = F.when(F.col("before").isNull(), F.col("doc_id")).otherwise(F.col("made"))
    return rows.withColumn("doc_id", own).select(*docs.columns)


@passing_others
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains.

    Texts with letters but fewer than ``JUDGED_GRAMS`` n-grams stay, as they are too short to judge.
    Repeated rows are reduced to one.
    """
    model = language_id.fit(docs.where(~language_id.held_out()))
    short = F.octet_length("text") < JUDGED_GRAMS + language_id.GRAM_BYTES - 1
    known = language_id.identify(docs.where(F.col("text").rlike(r"\p{L}")), model, docs.columns).where(
        short | (F.col("score") >= MIN_LANGUAGE_SCORE))
    return with_own_ids(known.select(*docs.columns))


@passing_others
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below its threshold."""
    model = quality.fit(quality.labelled(docs, table(spark, sf_dir, "labels")))
    good = quality.score(docs, model).where(F.col("score") >= quality.THRESHOLD)
    return docs.join(good.select("doc_id"), "doc_id", "left_semi")


@passing_others
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and the documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_runs(docs)
    left = cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).drop("removed_lines")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@passing_others
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    first = simhash.near_duplicate_groups(docs).where("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_tokens(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each of them keeps."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

"""The whole pipeline on the smallest sample, and its stages on made-up documents."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up texts that teach two languages.
TAUGHT = [(i, f"{text} {i} " * 20, lang) for i, (text, lang) in enumerate(
    [("the house and the garden", "en"), ("das Haus und der Garten", "de")] * 10)]


def corpus(spark, texts):
    """The taught documents, and ``texts`` with ids from 100 on."""
    return spark.createDataFrame(TAUGHT + [(100 + i, t, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")


def kept_ids(docs):
    return sorted(r.doc_id for r in docs.collect() if r.doc_id >= 100)


def test_short_texts_are_not_judged_by_language(spark):
    noise = "".join(map(chr, np.random.default_rng(0).integers(97, 123, 900)))
    docs = corpus(spark, ["Re.", "A.", "A.\nRights.", "...", "", None, "12 34", noise, "the garden and the house " * 20])
    assert kept_ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == [100, 101, 102, 108]


def test_repeated_rows_are_packed_once(spark):
    docs = corpus(spark, ["the house " * 30, "the garden and the house " * 20])
    again = docs.where("doc_id = 100").withColumn("text", F.lit("das Haus und der Garten im Haus " * 9))
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(docs).union(again), "")
    rows = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, "").where("doc_id < 0 or doc_id >= 100").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len({r.text for r in rows}) == 3


def test_documents_without_an_id_stay(spark):
    docs = corpus(spark, []).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    rows = corpus_pipeline.keep_known_languages(spark, docs.union(docs), "").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len(TAUGHT)
    assert sum(r.doc_id < 0 for r in rows) == 2


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    kept = set(packed.doc_id)
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert (packed.groupby("sequence_id").length.sum() <= 2048).all()


def test_other_columns_and_empty_tables_pass_all_stages(spark, tmp_path):
    docs = corpus(spark, ["the garden and the house " * 20])
    names = ["score", "lang_pred", "made", "before", "removed_lines", "others", "component_id"]
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (docs, docs.limit(0)):
        left = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, str(tmp_path))
            assert left.columns == docs.columns
        found = left.collect()
        assert bool(found) == (rows is docs) and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)
        assert (corpus_pipeline.pack_sequences(spark, left, str(tmp_path)).count() > 0) == bool(found)

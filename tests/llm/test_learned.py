"""Language and quality models on held-out rows of the sample tables, and on odd rows."""

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from velocast.llm import language_id, quality


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_odd_texts_have_a_language_result(spark):
    taught = spark.createDataFrame(
        [(i, t, l) for i, (t, l) in enumerate([("the house and the garden " * 9, "en"), ("das Haus und der Garten " * 9, "de"),
                                               (None, "de"), ("no language", None)])], "doc_id long, text string, lang string")
    model = language_id.fit(taught)
    rows = language_id.identify(documents(spark, ODD_TEXTS + ["the garden", "der Garten"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and [r.lang_pred for r in rows[-2:]] == ["en", "de"]
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = language_id.fit(taught.limit(0))
    assert {r.lang_pred for r in language_id.identify(taught, nothing).collect()} == {"und"}


def test_any_number_of_languages_is_told_apart(spark):
    draw = np.random.default_rng(6)  # 130 made-up languages with ten words each
    words = [["".join(map(chr, w)) for w in draw.integers(97, 123, (10, 7))] for _ in range(130)]
    rows = [(k, " ".join(draw.choice(own, 40)), f"language {k}") for k, own in enumerate(words)]
    taught = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(taught, language_id.fit(taught)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == [r[2] for r in rows]


def test_quality_of_held_out_documents(spark, sf001):
    found = quality.document_quality(spark, sf001)
    rows = found.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_odd_texts_have_a_quality_score(spark):
    model = quality.AttentionModel(quality.passage_features("").shape[1])
    rows = quality.score(documents(spark, ODD_TEXTS), model).toPandas()
    assert len(rows) == len(ODD_TEXTS) and rows.score.between(0, 1).all()


def test_texts_score_alike_without_both_labels(spark):
    texts = documents(spark, ODD_TEXTS)
    for label in ("null", "0", "1"):
        model = quality.fit(texts.selectExpr("doc_id", "text", f"cast({label} as int) as quality"))
        assert {r.score for r in quality.score(texts, model).collect()} == {0.5}
    assert quality.THRESHOLD <= 0.5


def test_attention_gradient_matches_differences():
    draw = np.random.default_rng(0)
    model, rows = quality.AttentionModel(5), draw.normal(size=(9, 5))
    starts, labels = np.array([0, 2, 5]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(rows, starts)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model.gradient(rows, starts, labels).items():
        at = (0,) * model.p[name].ndim
        before = model.p[name][at]
        model.p[name][at] = before + 1e-5
        up = loss()
        model.p[name][at] = before - 1e-5
        assert np.isclose((up - loss()) / 2e-5, slope[at], atol=1e-6)
        model.p[name][at] = before

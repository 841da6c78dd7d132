"""Exact sizes, determinism and partition independence of the hash-ranked samples."""

from __future__ import annotations

from velocast.operators import sampling
from velocast.operators.sampling import half_sample, sample_exact, sampled_backups, train_test_split
from velocast.plans.analysis import model_train_test_split, train_scaled_features
from velocast.plans.tables import exact_half_sample


def _ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_half_sample_is_exact_and_stable(spark):
    df = spark.range(1, 102).withColumnRenamed("id", "id")
    a = half_sample(df, "id", seed=7)
    assert a.count() == 50
    assert _ids(a) == _ids(half_sample(df.repartition(13), "id", seed=7))
    assert len(set(_ids(a))) == 50
    assert _ids(a) != _ids(half_sample(df, "id", seed=8))


def test_split_sizes_and_disjoint_sides(spark):
    df = spark.range(1, 102)
    s = train_test_split(df, "id", 0.3, 42)
    test = _ids(s.where("split = 'test'"))
    train = _ids(s.where("split = 'train'"))
    assert len(test) == 31 and len(train) == 70
    assert not set(test) & set(train)
    again = train_test_split(df.repartition(5), "id", 0.3, 42)
    assert _ids(again.where("split = 'test'")) == test


def test_sample_on_larger_input_crosses_buckets(spark):
    df = spark.range(0, 300_000)
    got = sample_exact(df, "id", 0.5, 1).count()
    assert got == 150_000


def test_empty_input(spark):
    df = spark.range(0)
    assert half_sample(df, "id", 1).count() == 0


def test_the_cut_is_found_in_small_steps(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_ROWS", 3)
    monkeypatch.setattr(sampling, "STEP_BITS", 2)
    df = spark.range(500)
    hashes = {r.id: r.h for r in df.selectExpr("id", "xxhash64(7L, id) AS h").collect()}
    for fraction in (0.001, 0.01, 0.37, 0.5, 0.998):
        assert _ids(sample_exact(df, "id", fraction, 7)) == sorted(sorted(hashes, key=hashes.get)[:int(500 * fraction)])


def test_backups_are_independent_halves(spark):
    rows = spark.range(1001).selectExpr("id", "id * 2 AS a", "id * 3 AS b")
    first, second = sampled_backups(rows, "id", [["id", "a"], ["id", "b"]])
    assert first.columns == ["id", "a"] and second.columns == ["id", "b"]
    assert first.count() == second.count() == 500
    assert 200 < first.join(second, "id").count() < 300


def test_sampling_jobs_read_the_readings_once(spark, sf0001):
    half = exact_half_sample(spark, sf0001)
    split = model_train_test_split(spark, sf0001)
    scaled = train_scaled_features(spark, sf0001)
    clean = {r.id for r in split.collect()}
    assert half.columns == ["id", "ts", "demand"] and split.where("split = 'test'").count() == -(-3 * len(clean) // 10)
    assert {r.id for r in scaled.collect()} == clean
    train = scaled.where("split = 'train'").selectExpr("avg(temp_z)", "stddev_pop(temp_z)").first()
    assert abs(train[0]) < 1e-9 and abs(train[1] - 1) < 1e-9
    # What is left to compute reads stored columns, not the versions of all readings.
    for rows in (half, split, scaled):
        assert "recorded_at" not in rows._jdf.queryExecution().toString()

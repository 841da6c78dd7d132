"""Archives read back as written; neighbours against brute force."""

import base64
import hashlib
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from velocast.llm import ann, warc


def test_pages_come_back_from_bundles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 200)
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "u\r\nx", None), (4, "http://b", ""), (5, "c", "é" * 500), (None, "d", "x")]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    index = warc.write_bundles(frame, str(tmp_path))
    rows = {r.page_id: r for r in warc.read_bundles(index).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert {k: r.refers_to for k, r in rows.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    assert rows[5].payload.decode() == "é" * 500 and rows[2].payload_bytes == 4 and rows[2].payload is None
    assert {r.page_id: r.payload for r in warc.read_records(index).collect()} == {k: r.payload for k, r in rows.items()}
    assert {k: r.record_type for k, r in rows.items()} == {k: "revisit" if k in (2, 4) else "response" for k in rows}
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    assert {k: r.payload_digest for k, r in rows.items()} == {p[0]: digest(p[2]) for p in pages[:5]}
    empty = warc.write_bundles(frame.limit(0), str(tmp_path))
    assert warc.read_bundles(empty).count() == 0


def test_each_bundle_is_read_by_a_task_of_its_own(spark, tmp_path):
    pages = spark.range(60).selectExpr("id as page_id", "'u' as url", "cast(id as string) as html").repartition(6)
    index = spark.createDataFrame([], warc.INDEX)
    for part in pages.randomSplit([1.0] * 5, 3):
        index = index.union(warc.write_bundles(part, str(tmp_path)))
    bundles = index.select("bundle").distinct().count()
    read = warc.read_bundles(index)
    assert bundles >= 5 and read.count() == 60
    sizes = read.select("page_id", F.spark_partition_id().alias("task")).distinct().groupBy("task").count()
    assert sizes.count() == bundles


def test_archives_may_lie_in_a_folder_with_hadoops_name_for_s3(monkeypatch):
    asked = []
    monkeypatch.setattr(warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=asked.append)))
    for path in ("s3a://bucket/a", "s3://bucket/a", "hdfs://host/a", "/a"):
        warc.opened(path)
    assert asked == ["s3://bucket/a", "s3://bucket/a", "hdfs://host/a", "/a"]


def test_neighbours_are_found(spark, sf0001):
    found = ann.embedding_neighbours(spark, sf0001).toPandas()
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").toPandas()
    vectors, hits, asked = np.stack(rows.embedding).astype(float), 0, 0
    for query in rows.vec_id[rows.vec_id % 100 == 0]:
        distance = np.sqrt(((vectors - vectors[rows.vec_id == query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((rows.vec_id, distance)) if rows.vec_id[i] != query][:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_increasing
        hits, asked = hits + len(set(own.vec_id) & set(rows.vec_id[best])), asked + 10
    assert hits / asked >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("inf"), 1.0]), (6, [1.0])]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, embedding array<float>, size string")
    found = ann.search(frame, frame.where("vec_id in (0, 3, 6)")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2)]
    assert ann.search(frame.limit(0), frame).count() == 0

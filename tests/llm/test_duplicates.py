"""Near-duplicate operators against brute force on small made-up rows."""

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from velocast.llm import embedding_dedup, line_dedup, simhash
from velocast.llm.components import connected_components


def groups_of(linked, ids):
    label = np.array(ids)
    while True:
        least = np.array([label[row].min() for row in linked | np.eye(len(ids), dtype=bool)])
        if (least == label).all():
            return dict(zip(ids, label.tolist()))
        label = least


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 3), (3, 7), (900, 130)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in [*range(101, 161), 900]} | {7: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_joins_on_a_hot_key_are_split(spark):
    limits = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in limits}
    rows = spark.range(0, 40000, 1, 8).selectExpr(
        "id as doc_id", "0 as line", "if(id % 2 = 0, 0, id) as one", "if(id % 2 = 0, 0, id) as two")
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        named = line_dedup.named(rows, ["one", "two"])
        assert len(named.collect()) == 20000
        assert "skew=true" in named._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_fingerprints_within_two_bits_are_linked(spark):
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 2**64, 60, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(p) for p in draw.choice(64, k, replace=False)) for b in bits for k in (1, 2, 3)]
    values = list(dict.fromkeys([*map(int, bits), *near]))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    edges = simhash.near_fingerprints(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    linked = np.array([[(a ^ b).bit_count() <= 2 for b in values] for a in values])
    assert {i: found.get(i, i) for i in range(len(values))} == groups_of(linked, list(range(len(values))))


def test_every_document_has_a_fingerprint_group(spark):
    texts = ODD_TEXTS + ["one two three four five", "One TWO three  four\nfive"]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).toPandas().set_index("doc_id")
    assert len(rows) == len(texts)
    assert all(rows.fingerprint[i] == "0" * 16 and rows.component_id[i] == 0 for i in (0, 1, 2))
    assert rows.component_id[len(texts) - 1] == len(texts) - 2
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:12] + draw.normal(0, 0.02, (12, 16)), np.repeat(base[:1], 5, axis=0)])
    rows = [(i, v.tolist(), i % 2 if i < 30 else (i - 30) % 2 if i < 42 else 0, "extra") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, 0, "extra") for i, v in enumerate(odd)] + [(200, vectors[0].tolist(), None, "extra")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    found = embedding_dedup.near_duplicates(frame).toPandas().set_index("vec_id").sort_index()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert found.n_links[:len(vectors)].tolist() == linked.sum(axis=1).tolist()
    assert found.component_id[:len(vectors)].to_dict() == groups_of(linked, list(range(len(vectors))))
    assert len(found) == len(rows) and (found.n_links[len(vectors):] == 0).all() and found.kept[len(vectors):].all()
    assert embedding_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 8)
    draw = np.random.default_rng(4)
    rows = [(i, (np.ones(8) + draw.normal(0, 0.01, 8)).tolist(), 1) for i in range(50)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(frame).toPandas()
    assert (found.n_links == 49).all() and (found.component_id == 0).all()


def without_later_runs(texts, min_words):
    """Delete each line that lies in a run of enough words which occurred before."""
    lines = [None if t is None else t.split("\n") for t in texts]
    first, runs = {}, []
    for d, own in enumerate(lines):
        for i in range(len(own or [])):
            for j in range(i + 1, len(own) + 1):
                if sum(len(line.split()) for line in own[i:j]) >= min_words:
                    runs.append((d, i, j))
                    first.setdefault(tuple(own[i:j]), (d, i))
    gone = {(d, k) for d, i, j in runs if first[tuple(lines[d][i:j])] < (d, i) for k in range(i, j)}
    return [None if own is None else "\n".join(x for k, x in enumerate(own) if (d, k) not in gone)
            for d, own in enumerate(lines)]


def test_later_copies_of_line_runs_go(spark):
    draw = np.random.default_rng(5)
    letters = ["a", "b b", "c\tc\tc", "   d", "", "  "]
    texts = ["\n".join(letters[k] for k in draw.integers(0, 6, draw.integers(1, 12))) for _ in range(40)]
    texts += [None, "", "a\n" * 30, texts[0], "long " * 20, "tab\t" * 20, "tab\t" * 20, "\n" * 20, "x y z" + "\n" * 9 + "x y z"]
    texts += ["w" + " " * 12 + "w", "w" + " " * 12 + "w", texts[-1], "e\u00a0f\u3000g h i j", "e\u00a0f\u3000g h i j"]
    found = line_dedup.remove_repeated_runs(documents(spark, texts), min_words=6)
    assert found.columns == ["doc_id", "text", "lang", "component_id", "row", "removed_lines"]
    assert [r.text for r in found.orderBy("doc_id").collect()] == without_later_runs(texts, 6)
    assert line_dedup.remove_repeated_runs(documents(spark, texts).limit(0)).count() == 0

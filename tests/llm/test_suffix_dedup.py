"""Removal of repeated strings against a count of all strings, on small made-up texts."""

import hashlib
from collections import Counter

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from velocast.llm import suffix_dedup


def without_repeats(texts, length):
    """Removed spans and kept bytes, by counting every string of the corpus."""
    data = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = np.zeros(len(b) + 2, dtype=bool)
        for i in range(len(b) - length + 1):
            if count[b[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = True
        spans = [*zip(np.flatnonzero(~gone[:-1] & gone[1:]).tolist(), np.flatnonzero(gone[:-1] & ~gone[1:]).tolist())]
        out.append((spans, bytes(x for x, g in zip(b, gone[1:]) if not g)))
    return out


def made_up(seed):
    draw = np.random.default_rng(seed)
    text = lambda n, letters="abé ": "".join(draw.choice(list(letters), n))
    passages = [text(n) for n in (58, 60, 61, 90, 200)]
    texts = [text(draw.integers(0, 90)) + passages[draw.integers(0, 5)] + text(draw.integers(0, 50)) for _ in range(60)]
    texts += [passages[4][:100] + "x" + passages[4][100:], passages[3] * 3, "é" * 80, "a" * 200, "ab" * 90, "\0" * 70, texts[0], texts[0]]
    return texts + ODD_TEXTS + [None]


def test_suffixes_are_sorted_in_two_stages():
    draw = np.random.default_rng(1)
    for letters in (2, 3, 200):
        texts = [bytes(draw.integers(0, letters, n, dtype=np.uint8)) for n in (1, 7, 40, 200, 33)] + [b"\1" * 50, b"\0" * 9]
        data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        order = suffix_dedup.suffix_array(data, bounds[1:], np.ones(len(data), bool), 1000)
        suffix = [t[i:] for t in texts for i in range(len(t))]
        assert sorted(order.tolist()) == list(range(len(data)))
        assert [suffix[i] for i in order] == sorted(suffix)


def test_every_repeated_string_goes(spark, monkeypatch):
    texts = made_up(2)
    expected = without_repeats(texts, 60)
    for group in (1024, 3):  # the second deals large groups out again
        monkeypatch.setattr(suffix_dedup, "GROUP_PIECES", group)
        found = suffix_dedup.remove_repeats(documents(spark, texts).withColumnRenamed("row", "kept"), 60)
        assert found.columns == ["doc_id", "text", "lang", "component_id", "removed", "kept"]
        for row in found.collect():
            spans, kept = expected[row.doc_id]
            if texts[row.doc_id] is None:
                assert row.removed is None and row.kept is None
            else:
                assert ([tuple(s) for s in row.removed], bytes(row.kept)) == (spans, kept), row.doc_id


def test_rows_without_ids_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, "x" * 10 + "abc " * 200), (5, "cba " * 300), (5, "cba " * 300), (6, "short"), (7, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    found = suffix_dedup.documents_without_repeats(spark, str(tmp_path)).collect()
    expected = without_repeats([t for _, t in rows], 400)
    assert sorted(map(str, map(tuple, found))) == sorted(str((
        i, len((t or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()))
        for (i, t), (spans, kept) in zip(rows, expected))
    assert suffix_dedup.remove_repeats(frame.limit(0)).count() == 0

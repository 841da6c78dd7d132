"""Token operators against the tokenizers library itself."""

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from velocast.llm import bpe_codec, packing, token_counts
from velocast.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, read_definition, tokenizer, tokenizer_file


def ids_of(name, text):
    return tokenizer(read_definition(tokenizer_file(name))).encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_piece_once_without_gaps(spark):
    texts = ODD_TEXTS + ["same words here"] * 40
    pieces = packing.token_pieces(documents(spark, texts), tokenizer_file(BYTE_TOKENIZER), 64)
    rows = packing.pack(pieces, 64).toPandas()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == ids_of(BYTE_TOKENIZER, texts[doc_id]) + [0]
        assert (own.length.iloc[1:] == 64).all()
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 64
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_fullest_combination_fills_as_well_as_any_subset():
    draw = np.random.default_rng(3)
    for _ in range(60):
        lengths = draw.integers(1, 30, 9).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest_combination(counts, 50)
        rest = sorted(lengths)[:-1]
        sums = {0}
        for n in rest:
            sums |= {s + n for s in sums}
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(lengths) + max(s for s in sums if s <= 50 - max(lengths))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_codec_agrees_with_the_library(spark, name):
    shared = " ".join(f"passage{i % 97}" for i in range(2000))
    texts = ODD_TEXTS + [shared, "before " + shared, shared + " after"]
    path = tokenizer_file(name)
    rows = bpe_codec.decode(bpe_codec.encode(documents(spark, texts), path), path).join(
        bpe_codec.encode(documents(spark, texts), path), "doc_id").toPandas()
    whole = tokenizer(read_definition(path))
    assert len(rows) == len(texts)
    for row in rows.itertuples():
        assert list(row.token_ids) == ids_of(name, texts[row.doc_id])
        assert row.decoded == whole.decode(list(row.token_ids), skip_special_tokens=False)


def test_counts_hold_at_every_prefix(spark):
    texts = [t and t[:300] for t in ODD_TEXTS]
    rows = token_counts.prefix_tokens(documents(spark, texts), tokenizer_file(BYTE_TOKENIZER)).toPandas()
    for row in rows.itertuples():
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode()) and row.n_tokens == len(ids_of(BYTE_TOKENIZER, text))
        for k in range(len(text) + 1):
            size = len(text[:k].encode())
            assert token_counts.tokens_in_prefix(row.token_steps, size) == len(ids_of(BYTE_TOKENIZER, text[:k]))
        assert token_counts.bytes_in_budget(row.token_steps, row.n_tokens) == row.n_bytes

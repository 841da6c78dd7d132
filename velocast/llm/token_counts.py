"""Exact token counts at every prefix of a text.

For each word, a prefix dynamic program finds the token that ends the encoding
of each prefix: the one whose predecessor, the last token of the prefix before
it, may stand next to it. The count at a prefix is then one more than the count
there. A text's counts are those of its words, added up, and are stored as one
signed step per byte. Summing steps tells how many tokens any prefix has, and
how much of a text fits a token budget, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.storage import table
from velocast.llm.tasks import map_batches
from velocast.llm.tokens import (BYTE_TOKENIZER, _LATIN, _SPLIT, PieceCache, WordCache, encoder, rank_encoding,
                                 read_definition, tokenizer_file)

TOKEN_LIMIT = 512
_PIECE = regex.compile(_SPLIT)
_CONTRACTIONS = {"'re", "'ve", "'ll"}
# Texts whose counts are not simply those of their pieces.
_JOINED = re.compile("<\\||\\s\\s|[^\x00-\x1b\x20-ɏ]")


def changes(counts: list[int]) -> bytes:
    """Differences of successive counts, as signed bytes."""
    return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])


class PrefixCounter:
    """Token counts at all prefixes of short texts, for a byte-level vocabulary in merge order."""

    def __init__(self, definition: str):
        self.ranks = rank_encoding(definition)
        if self.ranks is None:
            raise ValueError("prefix counts need a byte-level vocabulary whose ids are in merge order")
        self.encode = encoder(definition)
        self.special = re.compile("|".join(map(re.escape, self.ranks.special_tokens_set)) or "(?!)")
        # Finds all tokens that end at each byte; a character stands for each byte.
        self.tokens = ahocorasick.Automaton()
        self.bytes = {}
        for token, rank in self.ranks._mergeable_ranks.items():
            self.tokens.add_word(token.decode("latin-1"), (len(token), rank))
            self.bytes[rank] = token
        self.tokens.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.pieces = PieceCache(lambda piece: changes(self.piece(piece)))

    def stand_together(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens."""
        if len(self.pairs) >= 500_000:
            self.pairs.clear()
        fits = self.pairs[left << 32 | right] = (
            self.ranks._encode_single_piece(self.bytes[left] + self.bytes[right]) == [left, right])
        return fits

    def piece(self, text: str) -> list[int]:
        """Counts at the byte prefixes of one pre-tokenised piece."""
        pairs, last, counts, done = self.pairs, [0], [0], -1
        for end, (size, token) in self.tokens.iter(text.encode().decode("latin-1")):
            if end == done:
                continue
            start = end + 1 - size
            if start:
                fits = pairs.get(last[start] << 32 | token)
                if not (self.stand_together(last[start], token) if fits is None else fits):
                    continue
            done = end
            last.append(token)
            counts.append(counts[start] + 1)
        del counts[0]
        if text in _CONTRACTIONS:  # one piece only when complete
            counts[1] = counts[0] + 1
        return counts

    def ordinary(self, text: str) -> list[int]:
        """Counts at the byte prefixes of a text without special tokens.

        Where a text stops changes how its end is split: a run of white space
        at the end is one piece but gives its last character to what follows,
        and a contraction is one only when complete.
        """
        counts, base, run, ends = [], 0, "", []
        for piece in _PIECE.findall(text):
            own = self.piece(piece)
            counts += [base + n for n in own] if base else own
            if run and piece[0].isspace():
                first = len(piece[0].encode())
                start = len(counts) - len(own)
                counts[start:start + first] = [base - ends[-1] + n
                                               for n in self.piece(run + piece[0])[-first:]]
            base += own[-1]
            run, ends = (piece, own) if piece.isspace() else ("", own)
        if counts and not _LATIN.fullmatch(text) and base != len(self.encode(text)):
            return self.one_by_one(text)
        return counts

    def one_by_one(self, text: str) -> list[int]:
        """Counts by encoding each prefix, for characters on which Unicode tables differ."""
        return [len(self.encode(text[:k + 1])) for k, c in enumerate(text) for _ in c.encode()]

    def steps(self, text: str) -> bytes:
        """Change of the token count at each UTF-8 byte of ``text``, as signed bytes.

        A special token counts as one once it is complete.
        """
        if not _JOINED.search(text):
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
        counts, base, at = [], 0, 0
        for match in self.special.finditer(text):
            own = self.ordinary(text[at:match.end() - 1])
            total = self.ordinary(text[at:match.start()])
            counts += [base + n for n in own]
            base += (total[-1] if total else 0) + 1
            counts.append(base)
            at = match.end()
        counts += [base + n for n in self.ordinary(text[at:])]
        return changes(counts)


@lru_cache(maxsize=2)
def step_counter(definition: str) -> Callable[[str], bytes]:
    """Steps of whole texts; those with joined pieces go word by word."""
    steps = PrefixCounter(definition).steps
    words = WordCache(steps)
    return lambda text: b"".join(words.all(text)) if _JOINED.search(text) else steps(text)


def prefix_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts at every prefix of every whole text: ``doc_id, n_bytes, n_tokens, token_steps``.

    ``token_steps`` holds a signed byte per UTF-8 byte of the text; the sum of
    the first ``n`` is the number of tokens of the text's first ``n`` bytes. A
    null or empty text has no bytes and no tokens. Other columns are ignored.
    """
    definition = read_definition(tokenizer_path)

    def run(batches):
        count = step_counter(definition)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                steps = [count(text) if text else b"" for text in part.column(1).to_pylist()]
                yield pa.record_batch(
                    [part.column(0), pa.array(map(len, steps), pa.int64()),
                     pa.array([int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps], pa.int64()),
                     pa.array(steps, pa.binary())], names=["doc_id", "n_bytes", "n_tokens", "token_steps"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, n_bytes long, n_tokens long, token_steps binary")


def tokens_in_prefix(token_steps: bytes, n_bytes: int) -> int:
    """Tokens of a text's first ``n_bytes`` bytes."""
    return int(np.frombuffer(token_steps, np.int8)[:n_bytes].sum(dtype=np.int64))


def bytes_in_budget(token_steps: bytes, max_tokens: int) -> int:
    """Length in bytes of the longest prefix with at most ``max_tokens`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(token_steps, np.int8), dtype=np.int64) <= max_tokens)
    return int(fits[-1]) + 1 if len(fits) else 0


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = prefix_tokens(table(spark, sf_dir, "documents"), tokenizer_path or tokenizer_file(BYTE_TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))

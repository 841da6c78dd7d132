"""BPE encoding and decoding that encodes shared passages once.

A rolling hash over the text's bytes cuts it into chunks at points that depend
on the content alone, so a passage that many documents share gives the same
chunks in all of them. Each worker keeps the ids of the chunks it has met.
Tokens may reach across a cut: the text around each join, between the last
point before it and the first point after it that no token can cross, is encoded
anew, so both sides agree with the ids of the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.storage import table
from velocast.llm.tasks import map_batches
from velocast.llm.tokens import WORD_TOKENIZER, encode_bytes, read_definition, tokenizer, tokenizer_file

WINDOW = 8
MEAN_CHUNK = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAFE = re.compile(r"(?<=\S) ")


def chunks(text: str, mean: int = MEAN_CHUNK) -> list[str]:
    """Cut ``text`` after each window of 8 bytes whose hash falls below a limit, about every ``mean`` bytes.

    Cuts lie between characters, never inside one. Long texts that repeat one
    pattern may give chunks of any length.
    """
    data = text.encode()
    if len(data) <= WINDOW:
        return [text]
    windows = np.ndarray(len(data) - WINDOW, "<u8", data, strides=(1,))
    cut = np.flatnonzero(windows * _MULTIPLIER < np.uint64(2**64 // mean)) + WINDOW
    stops = [int(c) for c in cut if data[c] & 0xC0 != 0x80]
    return [data[a:b].decode() for a, b in zip([0, *stops], [*stops, len(data)])]


class ChunkEncoder:
    """Encodes whole texts chunk by chunk and remembers chunks, up to about ``size`` characters of them."""

    def __init__(self, definition: str, size: int = 16_000_000):
        self.definition, self.size, self.held, self.known = definition, size, 0, {}

    def inner(self, chunk: str) -> tuple[int, int, bytes] | None:
        """The part of a chunk between its first and last uncrossable point, with its ids; None without two such points."""
        found = self.known.get(chunk, self)
        if found is not self:
            return found
        found = None
        if first := _SAFE.search(chunk):
            start, stop = first.start(), chunk.rfind(" ")
            while stop > start and chunk[stop - 1].isspace():
                stop = chunk.rfind(" ", 0, stop)
            if stop > start:
                found = start, stop, encode_bytes(self.definition, chunk[start:stop])
        self.held += len(chunk)
        if self.held > self.size:
            self.known, self.held = {}, len(chunk)
        self.known[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit numbers."""
        ids, join = [], []
        for chunk in chunks(text or ""):
            if (inner := self.inner(chunk)) is None:
                join.append(chunk)
                continue
            start, stop, known = inner
            join.append(chunk[:start])
            ids += [encode_bytes(self.definition, "".join(join)), known]
            join = [chunk[stop:]]
        return b"".join([*ids, encode_bytes(self.definition, "".join(join))])


@lru_cache(maxsize=4)
def chunk_encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, token_ids array<int>``.

    The ids are those of the tokenizers library without added special tokens.
    A null or empty text has no ids. Other columns are ignored.
    """
    definition = read_definition(tokenizer_path)

    def run(batches):
        encoder = chunk_encoder(definition)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)],
                                      names=["doc_id", "token_ids"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Text of each row's ``token_ids``, special tokens included; the other columns pass through.

    Null ids stay null; ids outside the vocabulary are left out, as the
    tokenizers library does. The result is in ``decoded``.
    """
    definition = read_definition(tokenizer_path)
    kept = [c for c in encoded.columns if c not in ("token_ids", "decoded")]

    def run(batches):
        whole = tokenizer(definition)
        size = whole.get_vocab_size()
        names = np.array([whole.id_to_token(i) for i in range(size)], dtype=object)
        plain = whole.decoder is None and all(n is not None for n in names)

        def text(ids: np.ndarray) -> str:
            if plain:  # without a decoder, the library joins the tokens with spaces
                return " ".join(names[ids[(ids >= 0) & (ids < size)]])
            return whole.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [text(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None
                         for x in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 [*kept, "decoded"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema if f.name in kept)
    return map_batches(encoded.select(*kept, "token_ids"), run, f"{schema}decoded string")


def round_trip_digests(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both forms."""
    path = tokenizer_path or tokenizer_file(WORD_TOKENIZER)
    encoded = encode(table(spark, sf_dir, "documents"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    return decode(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

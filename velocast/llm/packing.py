"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Minimum bin slack: for each sequence, subset sums over the lengths still
available, kept as the bits of one integer, find the fullest combination; that
combination is then removed. Only the number of pieces per length matters for
this, so the plan is made from a histogram with at most ``capacity`` lengths,
and a combination is used as often as the histogram allows. Spark tokenises the
documents, numbers the pieces of each length and places every piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.storage import stored, table
from velocast.llm.tasks import map_batches
from velocast.llm.tokens import BYTE_TOKENIZER, encode_bytes, read_definition, tokenizer_file

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces of one length are numbered in this many independent groups, as one length may be very common.
RANK_GROUPS = 128

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("token_ids", pa.binary())])


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut where a document is longer than ``capacity``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Each document
    ends with id 0, so a null or empty text gives one piece of one token. Of a
    document that is cut, every piece but the first holds exactly ``capacity``
    tokens. Returns ``doc_id, piece, start, length, token_ids``; the ids are
    little-endian unsigned 32-bit numbers.
    """
    definition = read_definition(tokenizer_path)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode_bytes(definition, text) + end
                    size = len(ids) // 4
                    stops = range((size - 1) % capacity + 1, size + 1, capacity)
                    starts = [0, *stops[:-1]]
                    rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(starts, stops))]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return map_batches(
        documents.select("doc_id", "text"), cut,
        "doc_id long, piece int, start long, length long, token_ids binary")


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with how many of each, that fill one sequence best; the longest available one is always in.

    Bit ``s`` of ``reached[k]`` says that the first ``k`` choices can sum to ``s``.
    """
    longest = max(counts)
    room = capacity - longest
    full = (1 << (room + 1)) - 1
    steps, reached = [], [1]
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == longest), room // length)
        block = 1
        while copies > 0 and not reached[-1] >> room & 1:
            take = min(block, copies)
            steps.append((length, take))
            reached.append((reached[-1] | reached[-1] << length * take) & full)
            copies -= take
            block *= 2
        if reached[-1] >> room & 1:
            break
    chosen = {longest: 1}
    rest = reached[-1].bit_length() - 1
    for (length, take), before in zip(reversed(steps), reversed(reached[:-1])):
        if not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + take
            rest -= length * take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Slots for all pieces of a length histogram.

    Row ``(length, first_rank, first_sequence, offset)``: the pieces of that
    length ranked ``first_rank`` and after, up to the next row's, go one each to
    the sequences from ``first_sequence`` on, at ``offset``. The number of rows
    depends on ``capacity``, not on the number of pieces.
    """
    left = {length: n for length, n in histogram.items() if n}
    placed = dict.fromkeys(left, 0)
    slots, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            for _ in range(n):
                slots.append((length, placed[length], sequence, offset))
                placed[length] += times
                offset += length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    All other columns of ``pieces`` pass through. Sequences are filled without
    gaps from offset 0. ``pieces`` is read twice, so it should be a stored
    table; lengths must lie between 1 and ``capacity``. An empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int"))
    sizes = grouped.groupBy("length", "_group").count().toPandas()  # at most capacity * RANK_GROUPS rows
    first = np.zeros((capacity + 1, RANK_GROUPS), dtype=np.int64)
    first[sizes["length"], sizes["_group"]] = sizes["count"]
    totals = first.sum(axis=1)
    first = np.cumsum(first, axis=1) - first
    slots = plan_sequences({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, capacity)
    sent = spark.sparkContext.broadcast((first, slots))
    ranked = grouped.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1)
    kept = pieces.columns

    def place(batches):
        first, slots = sent.value
        by_rank = slots[:, 0] << 40 | slots[:, 1]
        for batch in batches:
            length, group, rank = (batch.column(n).to_numpy().astype(np.int64) for n in ("length", "_group", "_rank"))
            rank = rank + first[length, group]
            slot = slots[np.searchsorted(by_rank, length << 40 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(ranked, place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies when the corpus is packed into 2048-token sequences."""
    pieces = token_pieces(table(spark, sf_dir, "documents"), tokenizer_path or tokenizer_file(BYTE_TOKENIZER))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(stored(narrow, "pieces"))


def packed_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``documents`` and keep the token ids beside their places, ready to be written as sequences."""
    pieces = token_pieces(documents, tokenizer_path or tokenizer_file(BYTE_TOKENIZER))
    return pack(stored(pieces, "token_pieces"))

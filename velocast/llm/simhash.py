"""SimHash near-duplicate detection by anchor-point covering.

A fingerprint has 64 bits, and two documents are linked when theirs differ in two
bits or fewer. One half of the bits then differs in one bit at most, so each
half is covered by itself. The anchors are the words of a covering code, the
31-bit Hamming code with the last bit free: no half is more than one bit
from an anchor. Each fingerprint goes to all anchors within that radius plus one
differing bit, 17 at most, so linked fingerprints meet at an anchor, and
fingerprints are compared only there.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.components import comparison_blocks, connected_components, least_reachable, whole_groups
from velocast.llm.storage import stored, table
from velocast.llm.tasks import map_batches

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK_ROWS = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a whole text; zero without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a
    text with fewer words than a shingle is one shingle. Repeated shingles
    count each time.
    """
    import xxhash

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` for documents with ``doc_id`` and ``text``; the long holds the 64 bits, signed."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = np.array([fingerprint(text, words) for text in part.column(1).to_pylist()], dtype=np.uint64)
                yield pa.record_batch([part.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def anchor_masks() -> np.ndarray:
    """For each of the 32 syndromes of a half, the changes that lead to the anchors within two bits.

    Bit ``p - 1`` stands at place ``p`` of the Hamming code, whose words are those where
    the places of all set bits cancel out. Bits ``i`` and ``i ^ syndrome`` together
    mend a half; place 0 is no bit. Bit 31 is free. Unused places repeat the first.
    """
    bit = np.array([0, *(1 << p for p in range(31))], dtype=np.int64)
    rows = []
    for syndrome in range(32):
        masks = [int(bit[i] ^ bit[i ^ syndrome]) for i in range(32) if i <= i ^ syndrome][:16 if syndrome else 1]
        masks.append(masks[0] ^ 1 << 31)
        rows.append(masks + masks[:1] * (17 - len(masks)))
    return np.array(rows, dtype=np.int64)


def anchors(half: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Anchors of 32-bit halves, a row of 17 each."""
    syndrome = np.zeros_like(half)
    for place in range(1, 32):
        syndrome ^= np.where(half >> (place - 1) & 1, place, 0)
    return half[:, None] ^ masks[syndrome]


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join all fingerprints within two bits, for distinct ``node, fingerprint``.

    At each anchor the edges form a forest over the linked fingerprints, so a
    large group of near copies gives as many edges as members, not pairs.
    """
    masks = anchor_masks()

    def post(batches):
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy().view(np.uint64)
            for side, half in enumerate((bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32))):
                found = anchors(half.astype(np.int64), masks)
                used = np.ones(found.shape, dtype=bool)
                used[:, 2:] = found[:, 2:] != found[:, :1]
                row, column = np.nonzero(used)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[row, column] | side << 32), batch.column("node").take(pa.array(row)),
                     batch.column("fingerprint").take(pa.array(row))], ["anchor", "node", "fingerprint"])

    def compare(batches):
        for rows, groups in whole_groups(batches, ["anchor", "_left", "_right"]):
            node = rows.column("node").to_numpy()
            bits = rows.column("fingerprint").to_numpy().view(np.uint64)
            a, b = [], []
            for start, stop in groups:
                own = bits[start:stop]
                linked = np.bitwise_count(own[:, None] ^ own[None, :]) <= MAX_BITS
                if linked.sum() > stop - start:
                    a.append(node[start:stop])
                    b.append(least_reachable(linked, node[start:stop]))
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    posted = map_batches(nodes.select("node", "fingerprint"), post, "anchor long, node long, fingerprint long")
    return map_batches(comparison_blocks(posted, ["anchor"], "node", BLOCK_ROWS), compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of
    the group, for every document with an id. Texts without words, null ones too,
    share fingerprint zero and are one group. Other columns are ignored.
    """
    marked = stored(fingerprints(documents.where("doc_id is not null"), words), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    joined = connected_components(near_fingerprints(nodes))
    named = nodes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))

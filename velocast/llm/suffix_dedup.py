"""Removal of every long string that a corpus holds more than once, with suffix arrays.

Strings of ``length`` bytes are dealt out by content, so that equal ones meet. Each string has an anchor, the place
with the smallest hash near its start, and strings side by side mostly share theirs. Such a piece of text goes to the group
of the bytes after its anchor. Groups of one piece are done, and equal pieces of a group count as one with several copies.

Each task sorts the suffixes of its groups in two stages: only suffixes smaller than their successors are compared
directly, and all others are induced from them by a scan of the buckets. Neighbours in the suffix array with a common prefix of
``length`` bytes are repeats. A group too large for that, such as one around a very common passage, is dealt out again
by shorter pieces, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.storage import stored, table
from velocast.llm.tasks import map_batches

LENGTH = 400
# Different pieces that a group may hold to be sorted in one task.
GROUP_PIECES = 1024
# Bytes of text sorted together.
SORTED_BYTES = 1 << 20
_SLICE = 1 << 17
_PLACE = np.uint64((1 << 24) - 1)


def values_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of a binary column; a null is empty."""
    column = column.fill_null(b"").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def anchored_pieces(data: np.ndarray, bounds: np.ndarray, length: int, near: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last start of the strings that share an anchor, side by side in one text, and that anchor."""
    long = np.flatnonzero(np.diff(bounds) >= length)
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[bounds[long]] += 1
    edge[bounds[long + 1] - length + 1] -= 1
    is_start = np.cumsum(edge, dtype=np.int8).astype(bool)
    for begin in range(0, len(data) - length + 1, _SLICE):
        starts = min(_SLICE, len(data) - length + 1 - begin)
        if not is_start[begin:begin + starts].any():
            continue
        eight = np.ndarray(starts + near - 1, dtype="<u8", buffer=data, offset=begin, strides=(1,))
        hashes = eight * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes &= ~_PLACE
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < near:  # the smallest of ever longer stretches
            step = min(span, near - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        anchor = (hashes & _PLACE).astype(np.int64)
        valid = is_start[begin:begin + starts]
        change = np.ones(starts + 1, dtype=bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | ~valid[1:] | ~valid[:-1]
        first, last = np.flatnonzero(change[:-1] & valid), np.flatnonzero(change[1:] & valid)
        yield begin + first, begin + last, begin + anchor[first]


def deal(texts: DataFrame, length: int, near: int) -> DataFrame:
    """Pieces of ``texts``: ``key, digest, one, two, at, copies, first, last``.

    ``first`` and ``last`` are starts of strings in the document, ``at`` is where the text begins there, ``key`` is the same for pieces with an equal string, and
    ``digest`` for equal pieces.
    """
    def cut(batches):
        import xxhash

        for batch in batches:
            data, bounds = values_of(batch.column("text"))
            view = memoryview(data)
            for first, last, anchor in anchored_pieces(data, bounds, length, near):
                row = np.searchsorted(bounds, first, side="right") - 1
                keys = [xxhash.xxh3_64_intdigest(view[a:a + length - near + 1]) for a in anchor.tolist()]
                digests = [xxhash.xxh3_64_intdigest(view[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                moved = batch.column("at").to_numpy()[row] - bounds[row]
                same = [batch.column(c).take(pa.array(row)) for c in ("one", "two", "at", "copies")]
                hashes = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (keys, digests)]
                yield pa.record_batch([*hashes, *same, pa.array(first + moved), pa.array(last + moved)],
                                      names=["key", "digest", "one", "two", "at", "copies", "first", "last"])

    return map_batches(texts, cut, "key long, digest long, one long, two long, at long, copies long, first long, last long")


def suffix_array(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` in the order of their suffixes, which end with their text and are told apart by ``depth`` bytes.

    ``ends`` holds the bound after each text. Only ``wanted`` places are sorted, with those that they are induced from.
    """
    size = len(data)
    place = np.arange(size)
    end = ends[np.searchsorted(ends, place, side="right")]
    # A suffix is smaller than its successor if the next other byte is larger; the end of a text is smaller than all bytes.
    rises = np.zeros(size, dtype=bool)
    other = np.full(size, size - 1)
    differs = np.flatnonzero((data[1:] != data[:-1]) | (place[1:] == end[:-1]))
    other[differs] = differs
    other = np.minimum.accumulate(other[::-1])[::-1]
    inside = other + 1 < end
    rises[inside] = data[other[inside] + 1] > data[other[inside]]
    # A larger suffix is induced from its successor, so places are needed up to the next smaller one or the end.
    seed = np.where(rises | (place + 1 == end), place, size)
    seed = np.minimum.accumulate(seed[::-1])[::-1]
    places = np.flatnonzero(wanted)
    needed = np.cumsum(np.bincount(places, minlength=size + 1) - np.bincount(seed[places] + 1, minlength=size + 1))[:-1] > 0

    text = data.tobytes()
    direct = np.flatnonzero(needed & rises)
    keys = [text[a:b] for a, b in zip(direct.tolist(), np.minimum(direct + depth, end[direct]).tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)] if keys else direct
    parts = np.searchsorted(data[direct], np.arange(257))

    falls = needed & ~rises
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def wait(places: np.ndarray) -> None:
        heads = data[places]
        by_head = np.argsort(heads, kind="stable")
        places, heads = places[by_head], heads[by_head]
        for group in np.split(places, np.flatnonzero(heads[1:] != heads[:-1]) + 1):
            if len(group):
                waiting[data[group[0]]].append(group)

    def induce(successors: np.ndarray) -> None:
        before = successors[successors > 0] - 1
        wait(before[falls[before] & (end[before] > before + 1)])

    wait(np.flatnonzero(falls & (place + 1 == end)))  # the end of a text comes before everything else
    for head in range(256):
        while waiting[head]:  # more follow while a byte repeats
            group = np.concatenate(waiting[head])
            waiting[head] = []
            order.append(group)
            induce(group)
        own = direct[parts[head]:parts[head + 1]]
        order.append(own)
        induce(own)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Bytes that each suffix of ``order`` has in common with the next one, up to ``length``."""
    windows = sliding_window_view(data, length)
    common = np.full(max(0, len(order) - 1), length)
    for i in range(0, len(common), 2048):
        differ = windows[order[i:i + 2048]][:len(common) - i] != windows[order[i + 1:i + 2049]]
        common[i:i + 2048] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    return common


def repeated_starts(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each place, within one text, also starts anywhere else."""
    ends = bounds[1:]
    room = np.repeat(ends, np.diff(bounds)) - np.arange(len(data)) >= length
    found = np.zeros(len(data), dtype=bool)
    if room.any():
        order = suffix_array(data, ends[np.diff(bounds) > 0], room, length)
        order = order[room[order]]
        same = np.flatnonzero(common_prefixes(data, order, length) >= length)
        found[order[same]] = found[order[same + 1]] = True
    return found


def repeats_in_groups(pieces: DataFrame, length: int) -> DataFrame:
    """Spans ``one, two, start, stop`` of repeated strings, found in suffix arrays of whole groups."""
    def blocks(batches):
        """Tables of whole groups with about ``SORTED_BYTES`` of text."""
        rest = None
        for batch in batches:
            for i in range(0, batch.num_rows, 2 * GROUP_PIECES):
                new = pa.Table.from_batches([batch.slice(i, 2 * GROUP_PIECES)])
                rest = new if rest is None else pa.concat_tables([rest, new])
                if rest.nbytes > SORTED_BYTES:
                    keys = rest.column("key").to_numpy()
                    whole = int(np.searchsorted(keys, keys[-1]))
                    if whole:
                        yield rest.slice(0, whole)
                        rest = rest.slice(whole)
        if rest is not None:
            yield rest

    def find(batches):
        for block in blocks(batches):
            block = block.combine_chunks()
            data, bounds = values_of(block.column("text").combine_chunks())
            data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
            found = np.concatenate([[False], repeated_starts(data, bounds, length), [False]])
            # Strings at the end of a piece never start next to those of the next piece.
            first, after = np.flatnonzero(found[1:-1] & ~found[:-2]), np.flatnonzero(found[1:-1] & ~found[2:])
            row = np.searchsorted(bounds, first, side="right") - 1
            moved = block.column("at").to_numpy()[row] - bounds[row]
            same = [block.column(c).take(pa.array(row)).combine_chunks() for c in ("one", "two")]
            yield pa.record_batch([*same, pa.array(first + moved), pa.array(after + moved + length)],
                                  names=["one", "two", "start", "stop"])

    return map_batches(pieces.repartition("key").sortWithinPartitions("key"), find,
                       "one long, two long, start long, stop long")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans ``one, two, start, stop`` of bytes in strings that occur more than once; they may overlap.

    ``texts`` has ``one, two`` (which name a document), ``at`` (where the text begins there), ``copies`` and ``text``.
    """
    found = []
    for near in (3 * length // 4, max(1, length // 25), 1):
        dealt = stored(deal(texts, length, near), "dealt_pieces")
        shared = stored(dealt.groupBy("key").agg(F.sum("copies").alias("n")).where("n > 1").select("key"), "shared_keys")
        dealt = stored(dealt.join(shared, "key"), "shared_pieces")
        kinds = stored(dealt.groupBy("key", "digest").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("one", "two", "at", "first", "last")).alias("piece")), "piece_kinds")
        found.append(dealt.join(kinds.where("copies > 1").select("key", "digest"), ["key", "digest"])
                     .select("one", "two", F.col("first").alias("start"), (F.col("last") + length).alias("stop")))
        groups = stored(kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1"), "piece_groups")
        asked = stored(kinds.join(groups, "key").select("piece.*", "key", "copies", (F.col("kinds") > GROUP_PIECES).alias("large"))
                       .groupBy("one", "two", "at").agg(F.collect_list(F.struct("first", "last", "key", "copies", "large")).alias("asked")),
                       "asked_pieces")
        part = F.col("piece")
        pieces = stored(
            texts.drop("copies").join(asked, ["one", "two", "at"]).select("one", "two", "at", "text", F.explode("asked").alias("piece"))
            .select("one", "two", "piece.key", "piece.copies", "piece.large", part["first"].alias("at"), F.substring(
                "text", (part["first"] - F.col("at") + 1).cast("int"),
                (part["last"] - part["first"] + length).cast("int")).alias("text")), "cut_pieces")
        found.append(repeats_in_groups(pieces.where("not large"), length))
        texts = pieces.where("large").drop("key", "large")
        if texts.isEmpty():
            break
    return reduce(DataFrame.union, found)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``removed`` and ``kept``: the spans of repeated bytes in a text, and the bytes that are left.

    Removed is each byte of a string of ``length`` bytes that also starts anywhere else in the corpus, in the same
    document included, all copies alike. Strings never cross documents, and overlapping ones count. ``text``
    is read as UTF-8, so ``kept`` may begin or end inside a character. ``removed`` lists ``start, stop``
    of each removed run. A null text has no spans and a null ``kept``. ``doc_id`` may be null or repeated: each row is a
    document. Columns of the input named ``removed`` or ``kept`` are replaced; all others pass through.
    """
    names = lambda row: [F.xxhash64(row["doc_id"], row["text"]).alias("one"),
                         F.xxhash64(F.lit(1), row["doc_id"], row["text"]).alias("two")]
    rows = documents.select(F.struct(*(c for c in documents.columns if c not in ("removed", "kept"))).alias("row"))
    rows = rows.select("row", *names(F.col("row")))
    text = F.col("row.text").cast("binary")
    texts = rows.where(F.octet_length("row.text") >= length).select(
        "one", "two", F.lit(0).cast("long").alias("at"), F.lit(1).cast("long").alias("copies"), text.alias("text"))
    by_start = Window.partitionBy("one", "two").orderBy("start", "stop")
    before = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = (repeated_spans(texts, length).distinct()
             .withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("new").over(by_start)).groupBy("one", "two", "run")
             .agg(F.min("start").alias("start"), F.max("stop").alias("stop")).groupBy("one", "two")
             .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("removed")))
    joined = rows.join(stored(spans, "repeated_spans"), ["one", "two"], "left")
    removed = F.when(F.col("row.text").isNotNull(), F.coalesce("removed", F.array().cast("array<struct<start:long,stop:long>>")))
    edge = lambda at: F.array(F.struct(at.cast("long").alias("start"), at.cast("long").alias("stop")))
    begins, ends = F.concat(edge(F.lit(0)), F.col("removed")), F.concat(F.col("removed"), edge(F.octet_length("row.text")))
    # One character stands for each byte while the parts are joined.
    parts = F.zip_with(begins, ends, lambda a, b: F.decode(F.substring(
        text, (a["stop"] + 1).cast("int"), (b["start"] - a["stop"]).cast("int")), "ISO-8859-1"))
    kept = F.when(F.col("removed").isNull(), text).otherwise(F.encode(F.array_join(parts, ""), "ISO-8859-1"))
    return joined.select("row.*", removed.alias("removed"), kept.alias("kept"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated strings of 400 bytes are gone."""
    rows = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    size = lambda s: s["stop"] - s["start"]
    removed, kept = F.coalesce("removed", F.array()), F.coalesce("kept", F.lit("").cast("binary"))
    return rows.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + size(s)), F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))

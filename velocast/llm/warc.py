"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that are compressed independently. Each bundle ends
with a seek table in a skippable frame, so ordinary Zstandard readers still read the whole file,
and an index maps each record to its frame and its offset within the frame. One
record is read by decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.storage import joined_to_summary, stored, table
from velocast.llm.tasks import map_batches
from velocast.session import fresh_dir

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; Hadoop's names for S3 are understood too."""
    scheme, mark, rest = path.partition("://")
    return fs.FileSystem.from_uri("s3://" + rest if mark and scheme in ("s3a", "s3n") else path)


def record_name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload to the response it refers to."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {record_name(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict, int]:
    """The record at ``offset`` and where the next one begins. Raises ValueError if a response's payload doesn't match its digest."""
    stop = data.index(b"\r\n\r\n", offset)
    head = dict(line.split(": ", 1) for line in data[offset:stop].decode().split("\r\n")[1:])
    start = stop + 4
    end = start + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", start) + 4
    length = int(data[start:body].rpartition(b"Content-Length: ")[2])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(name.rpartition(":")[2].rstrip(">"))
    payload = None
    if head["WARC-Type"] == "response":
        payload = data[body:end]
        if len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    return {"page_id": number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"], "payload_digest": digest, "payload_bytes": length, "payload": payload,
            "refers_to": number(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None}, end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the compressed and plain sizes of all frames, as the seekable format lays it out."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries)) + entries


def read_seek_table(file) -> list[tuple[int, int]]:
    """Offset and size of each frame of an open bundle."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each of ``page_id, url, html`` below ``folder`` and return the index.

    Among equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest ``page_id``
    is a response and the others are revisits of it. A null html is an empty payload, a null url is
    left out, and rows without an id aren't written. Other columns are ignored. Every task writes
    one bundle under a new name; only bundles of tasks that ended well are in the index.
    """
    rows = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    firsts = rows.groupBy("same").agg(F.min("page_id").alias("first"))
    repeated = (F.col("page_id") != F.col("first")) & (F.length("payload") >= min_revisit_bytes)
    chosen = joined_to_summary(rows, firsts, ["same"]).select("page_id", "url", "payload", F.when(repeated, F.col("first")).alias("refers_to"))

    def write(batches):
        import zstandard

        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True)
        frames, plain, held, at = [], [], 0, 0
        out = None
        waiting: list[tuple[int, int, int]] = []

        def close_frame():
            nonlocal plain, held, at, waiting, out
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            data = pack.compress(b"".join(plain))
            out.write(data)
            frames.append((len(data), held))
            done = [(page, f"{folder}/{name}", at, len(data), start, size) for page, start, size in waiting]
            at += len(data)
            plain, held, waiting = [], 0, []
            return pa.record_batch([pa.array(c) for c in zip(*done)], names=[x.split()[0] for x in INDEX.split(", ")])

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                data = record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                waiting.append((page_id.as_py(), held, len(data)))
                plain.append(data)
                held += len(data)
                if held >= FRAME_BYTES:
                    yield close_frame()
        if waiting:
            yield close_frame()
        if out:
            out.write(seek_table(frames))
            out.close()

    return stored(map_batches(chosen, write, INDEX), "warc_index")


def _batch(records: list[dict]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pa.record_batch([pa.array([r[n] for r in records], t) for n, t in zip(names, types)], names=names)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the files in column ``bundle``, frame by frame as their seek tables tell; a task for each file."""

    def read(batches):
        import zstandard

        for batch in batches:
            for path in batch.column("bundle").to_pylist():
                store, name = opened(path)
                with store.open_input_file(name) as file:
                    for offset, size in read_seek_table(file):
                        file.seek(offset)
                        data = zstandard.ZstdDecompressor().decompress(file.read(size))
                        found, at = [], 0
                        while at < len(data):
                            one, at = parse(data, at)
                            found.append(one)
                        yield _batch(found)

    files = bundles.select("bundle").distinct()
    return map_batches(files.repartitionByRange(max(1, files.count()), "bundle"), read, RECORDS)


def read_records(index: DataFrame) -> DataFrame:
    """Only the records of some index rows, each by its frame and the offset within it."""

    def read(batches):
        import zstandard

        for batch in batches:
            for row in batch.to_pylist():
                store, name = opened(row["bundle"])
                with store.open_input_file(name) as file:
                    file.seek(row["frame_offset"])
                    data = zstandard.ZstdDecompressor().decompress(file.read(row["frame_bytes"]))
                yield _batch([parse(data, row["record_offset"])[0]])

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(index.repartition(tasks, "bundle", "frame_offset"), read, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return what their records say."""
    index = write_bundles(table(spark, sf_dir, "pages"), fresh_dir(spark, "llm", "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

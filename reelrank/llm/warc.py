"""WARC archives in seekable Zstandard bundles: frames of a few records, a seek table, and an index to each record.

A bundle is a file of independent Zstandard frames. A last skippable frame holds
the seek table (compressed and full size of each frame), so any Zstandard reader
can read the whole file and a seeking reader decompresses one frame only.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import saved
from reelrank.llm.words import chunks

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30

INDEX = "bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long, refers_to string"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists (compressed, full) sizes of all frames before it."""
    body = b"".join(struct.pack("<II", *x) for x in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an open bundle, from its last bytes."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, compressed))
        start += compressed
    return frames


def record_name(record_id: str | None) -> str:
    """The URN of a page; records of pages without an id get one that no page has."""
    return f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:page:{record_id}>"


def page_id(name: str | None) -> str | None:
    return name[len("<urn:page:") : -1] if name and name.startswith("<urn:page:") else None


def warc_record(record_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the payload's digest and no payload of its own."""
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}", f"WARC-Record-ID: {record_name(record_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if refers_to is not None else payload
    return "\r\n".join([*head, "Content-Type: text/html", f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


class Bundle:
    """A new bundle file that takes records one after another."""

    def __init__(self, store: fs.FileSystem, root: str):
        self.name, self.at, self.frames, self.frame = f"{uuid.uuid4().hex}.warc.zst", 0, [], bytearray()
        self.file, self.packer = store.open_output_stream(f"{root}/{self.name}", compression=None), zstandard.ZstdCompressor(level=3)
        self.waiting: list[tuple[int, int]] = []

    def add(self, record: bytes) -> None:
        self.waiting.append((len(self.frame), len(record)))
        self.frame += record

    def flush(self) -> list[tuple[str, int, int, int, int]]:
        """Write the records added since the last call as one frame; return where each lies."""
        if not self.frame:
            return []
        packed = self.packer.compress(bytes(self.frame))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.frame)))
        places = [(self.name, self.at, len(packed), start, size) for start, size in self.waiting]
        self.at += len(packed)
        self.frame, self.waiting = bytearray(), []
        return places

    def close(self) -> None:
        self.file.write(seek_table(self.frames))
        self.file.close()


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The folder on the file system that Spark means by it, as a URI for tasks."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 1000, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one record per page into bundles under ``folder``; return where each record lies.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest id is a response and the others are revisits of it. A null
    payload is empty; a null id stays null and never stands for others. Rows that
    repeat the winner's id and payload are responses too. An empty table writes no
    record. ``folder`` is a path that Spark and every executor can write; a task
    fills bundles of about ``BUNDLE_BYTES`` there, one at a time.
    """
    target, date = shared_uri(pages.sparkSession, folder), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"), html.alias("text"), F.sha1(html).alias("digest"))
    large = pages.select(F.col(id_column).alias("id"), F.sha1(html).alias("digest"), F.octet_length(html).alias("n")).where(F.col("n") >= smallest_revisit)
    winners = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Decisions travel as short rows; the pages themselves move once, by id, so copies of one payload spread out.
    revisits = large.drop("n").join(winners.drop("n"), "digest").where("id < refers_to").distinct()
    decided = rows.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string").alias("id"), "url", "text", "digest", F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        bundle = None
        for batch in chunks(batches):
            bundle, places = bundle or Bundle(store, root), []
            for row in batch.to_pylist():
                bundle.add(warc_record(row["id"], row["url"], row["text"].encode(), row["digest"], row["refers_to"], date))
                if len(bundle.frame) >= FRAME_BYTES:
                    places += bundle.flush()
            places += bundle.flush()
            if bundle.at >= BUNDLE_BYTES:
                bundle.close()
                bundle = None
            kinds = [pa.string(), *[pa.int64()] * 4]
            yield pa.record_batch([batch.column("id"), *(pa.array(x, k) for x, k in zip(zip(*places), kinds)), batch.column("refers_to")], names=["id", *(x.split()[0] for x in INDEX.split(", "))])
        if bundle:
            bundle.close()

    # The saved index names only the bundles of tasks that were counted; a task that ran twice leaves a bundle nobody reads.
    return saved(decided.mapInArrow(write, f"id string, {INDEX}"), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read each indexed record back from its frame: id, size, digest, type and target, all from the archive.

    A response's size and digest are measured on the payload that was read. A
    revisit states those of the payload that it refers to.
    """

    source = shared_uri(index.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(source)
        unpacker = zstandard.ZstdDecompressor()
        opened, at, frame, file, known = None, None, b"", None, set()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["bundle"] != opened:
                    if file:
                        file.close()
                    file, opened, at = store.open_input_file(f"{root}/{row['bundle']}"), row["bundle"], None
                    known = set(read_seek_table(file))
                if row["frame_start"] != at:
                    at = row["frame_start"]
                    if (at, row["frame_bytes"]) not in known:
                        raise ValueError(f"{opened} has no frame at {at}")
                    file.seek(at)
                    frame = unpacker.decompress(file.read(row["frame_bytes"]))
                fields, payload = parse_record(frame[row["record_start"] : row["record_start"] + row["record_bytes"]])
                whole = fields["WARC-Type"] == "response"
                found.append((
                    page_id(fields["WARC-Record-ID"]), len(payload) if whole else int(fields["X-Payload-Length"]),
                    hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    fields["WARC-Type"], page_id(fields.get("WARC-Refers-To")),
                ))
            if found:
                kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*found), kinds)], names=["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        if file:
            file.close()

    return index.mapInArrow(read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string")

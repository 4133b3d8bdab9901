"""WARC archives as seekable Zstandard bundles."""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkscape.llm.common import file_system, settle

#: Of the seekable format: the magic numbers of the skippable frame and of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 26
CRLF = b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record with an HTTP response block; a revisit keeps the HTTP header only."""
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    http = CRLF.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=UTF-8",
                      b"Content-Length: %d" % len(payload), b"", b""])
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: {digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode("utf-8", "replace") + CRLF * 2 + block + CRLF * 2


def parse_record(data: bytes) -> dict:
    """Fields of one record; the payload of a response is hashed anew, a revisit names its digest."""
    head, _, rest = data.partition(CRLF * 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(CRLF * 2)
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    stated = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != stated):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": stated,
            "record_type": kind, "refers_to": number(fields.get("WARC-Refers-To"))}


class Bundle:
    """A file of independent Zstandard frames, followed by their seek table."""

    def __init__(self, stream):
        self.stream, self.frames, self.buffer, self.written = stream, [], bytearray(), 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset within that frame."""
        if self.buffer and len(self.buffer) + len(data) > FRAME_BYTES:
            self.flush()
        at = len(self.frames), len(self.buffer)
        self.buffer += data
        return at

    def flush(self) -> None:
        if self.buffer:
            packed = self.compressor.compress(bytes(self.buffer))
            self.stream.write(packed)
            self.frames.append((len(packed), len(self.buffer)))
            self.written += len(packed)
            self.buffer = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.stream.close()


def read_frame(stream, number: int, starts: list[tuple[int, int]] | None = None) -> bytes:
    """Decompress one frame of a seekable bundle."""
    at, size = (starts or frame_starts(stream))[number]
    stream.seek(at)
    return zstandard.ZstdDecompressor().decompress(stream.read(size))


def frame_starts(stream) -> list[tuple[int, int]]:
    """Position and compressed size of every frame, from the seek table at the end of the file."""
    end = stream.seek(0, 2)
    stream.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    stream.seek(end - 9 - 8 * count)
    at, starts = 0, []
    for size, _ in struct.iter_unpack("<II", stream.read(8 * count)):
        starts.append((at, size))
        at += size
    return starts


def write_archives(pages: DataFrame, folder: str, shared_from: int = 1000) -> DataFrame:
    """Write a record per page into bundles below ``folder`` and return the index of records.

    ``folder`` is a path or URI that every executor reaches.  The payload is
    ``html`` in UTF-8; null counts as empty.  Of the pages with equal payloads of
    at least ``shared_from`` bytes, that with the largest ``page_id`` is stored
    in full and the others refer to it.  Pages without an id are stored in full.

    The index has ``page_id``, ``file``, ``frame``, ``position`` in the
    decompressed frame and ``size``.  Each attempt of a task writes files of its
    own; the index names those of the attempt that counted.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    marks = settle(pages.select("page_id", F.sha1(body).alias("digest"), F.octet_length(body).alias("octets"))
                   .where((F.col("octets") >= shared_from) & F.col("page_id").isNotNull()))
    kept = marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = settle(marks.join(kept.where("n > 1"), "digest").where("page_id <> refers_to")
                      .select("page_id", "digest", "refers_to").distinct())

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, name, rows = None, "", []
        system, root = file_system(folder)
        for batch in batches:
            for page in batch.itertuples(index=False):
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(system.open_output_stream(f"{root}/{name}", compression=None))
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page.page_id, page.refers_to))
                data = record(page_id, page.url, (page.html or "").encode(), refers_to)
                rows.append((page_id, name, *bundle.add(data), len(data)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
        if bundle:
            bundle.close()
        yield pd.DataFrame(rows, columns=["page_id", "file", "frame", "position", "size"]).astype(
            {"page_id": "Int64"})

    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    # An id may stand for several payloads, of which only some are stored elsewhere.
    rows = (pages.select("page_id", "url", "html", F.sha1(body).alias("digest"))
            .join(revisits, ["page_id", "digest"], "left").drop("digest"))
    return settle(rows.mapInPandas(store, "page_id long, file string, frame int, position long, size long"))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record back from its frame and check it against its digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``, a row per record.
    """
    # The index is small, but what it points to isn't: a task per bundle.
    bundles = max(1, index.select("file").distinct().count())
    frames = index.repartition(bundles, "file").groupBy("file", "frame").agg(
        F.sort_array(F.collect_list(F.struct("position", "size"))).alias("records"))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        name, stream, starts = None, None, None
        for batch in batches:
            rows = []
            for file, frame, records in zip(batch["file"], batch["frame"], batch["records"], strict=True):
                if file != name:
                    name, stream = file, system.open_input_file(f"{root}/{file}")
                    starts = frame_starts(stream)
                data = read_frame(stream, frame, starts)
                rows += [parse_record(data[r["position"] : r["position"] + r["size"]]) for r in records]
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.sortWithinPartitions("file", "frame").mapInPandas(
        load, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")

"""Web pages to WARC archives and back.

Every record is a gzip member of its own.  A payload that an earlier page
already has is archived as a revisit, which names that page's response instead
of repeating the bytes.  The reader goes through an archive once, from front to
back: it inflates a few kilobytes at a time, takes each block's length from its
header and checks the digests, so its memory depends on the largest record and
not on the archive.

Archives are written and read by the tasks themselves, through the file system
that the folder's URI names; the folder must be one that all executors reach.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One archived page as a gzip member; ``refers_to`` makes it a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to), "WARC-Truncated": "length"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of an archive, one at a time."""
    data = file.read(READ)
    while data:
        inflate, parts = zlib.decompressobj(16 + zlib.MAX_WBITS), []
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else file.read(READ)
        yield b"".join(parts)
        data = data or file.read(READ)


def headers(text: bytes) -> dict[str, str]:
    """Fields after the first line, by lower-case name."""
    pairs = (line.partition(":") for line in text.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_archive(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of every record; damage raises ValueError."""
    for member in members(file):
        head, found, rest = member.partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ValueError("a record has no WARC header")
        fields = headers(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields['warc-record-id']} is not as long as its header says")
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["warc-block-digest"]:
            raise ValueError(f"{fields['warc-record-id']} does not match its block digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-type"] == "response" and (
                f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["warc-payload-digest"]):
            raise ValueError(f"{fields['warc-record-id']} does not match its payload digest")
        yield fields, headers(http), payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder``; returns the (path) of each archive.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the
    one with the smallest page_id is a response and the others revisit it.  A
    NULL html is empty, a NULL url too.  Repeated rows of that page are all
    responses; where no page of a payload has an id, so are all of them.  Each
    task writes one archive, under a name of its own attempt.  The returned
    paths are read back only once, so a repeated attempt leaves an unused file.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, written = None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "first"))):
                page_id, url, payload, digest, first = (v.as_py() for v in row)
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record(page_id, url, payload, digest, None if first == page_id else first))
                written += 1
        if out:
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [written]})

    return rows.join(firsts, "digest", "left").mapInArrow(of_batches, "path string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``: its page, full payload size and digest, type and origin."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(name, compression=None) as file:
                    for fields, http, _ in read_archive(file):
                        refers_to = page_of(fields.get("warc-refers-to"))
                        rows.append((page_of(fields["warc-record-id"]), fields["warc-target-uri"],
                                     int(http["content-length"]),
                                     fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"],
                                     refers_to))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    # One task per archive: the rows are short, so adaptive execution would put all of them in one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(of_batches, RECORD)

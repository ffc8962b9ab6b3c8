"""Web archives (WARC) of page tables, with a two-level capture index.

Every page becomes one gzip member of a WARC file, so that a single range
read gets it.  The index has one line per capture under its reversed-host
URL key (``com,example,www)/path``).  Sorted lines are cut into shards, each
shard into compressed blocks, and a sparse directory holds only the first key
of each block.  A lookup finds the block by binary search in the directory,
reads that block alone, and finds the line by binary search in it.

Files are written under names of their own in each task attempt and count
only once the returned tables name them, so retried tasks leave no wrong
records.  Folders can be on any file system that pyarrow can open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import checkpoint_root

BLOCK_LINES = 3000
#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 0
CAPTURES = "line_key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query; no scheme, port, user or white space."""
    try:
        parts = urlsplit(url or "")
        host, path = parts.hostname or "", parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:
        host, path = "", url or ""
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return quote(f"{host}){path or '/'}", safe="!$&'()*+,/:;=?@[]%~#|{}^`\"<>\\")


def line_key(url: str | None, page_id: int | None) -> str:
    """Unique and ordered index key of one capture."""
    return f"{url_key(url)} {(page_id if page_id is not None else -(2**63)) + 2**63:020d}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def _first_pages(pages: DataFrame, least: int) -> DataFrame:
    """page_id, digest and first: the smallest page_id with the same payload."""
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.sha1(body).alias("digest"), F.octet_length(body).alias("size")).distinct()
    groups = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first"))
    return rows.join(groups, "digest", "left").select("page_id", "digest", "first")


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return where each lies.

    Of equal payloads the one with the smallest page_id is stored and the
    others revisit it; repeated rows of that page_id are all stored.  NULL
    html is an empty payload.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    first = _first_pages(pages, least).withColumnRenamed("page_id", "_id")
    keyed = pages.withColumn("_digest", F.sha1(F.coalesce("html", F.lit(""))))
    joined = keyed.join(first, keyed["page_id"].eqNullSafe(first["_id"]) & (keyed["_digest"] == first["digest"])).select("page_id", "url", "html", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, name, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
        try:
            for batch in batches:
                rows = []
                for page, url, html, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first"))):
                    out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                    data = gzip.compress(_record(page, url, (html or "").encode(), None if first is None or first == page else first, date), 6, mtime=0)
                    out.write(data)
                    rows.append((line_key(url, page), page, name, at, len(data)))
                    at += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["line_key", "page_id", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return joined.mapInArrow(write, CAPTURES).checkpoint()


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the capture index; returns (first key, file) of each shard, in order.

    There is at most one shard per shuffle partition, whatever the number of captures.
    """
    shards = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, directory, block, at, out = f"{uuid.uuid4().hex}.idx", [], [], 0, None

        def flush() -> None:
            nonlocal at
            data = zlib.compress("\n".join(block).encode())
            out.write(data)
            directory.append([block[0].split("\t", 1)[0], at, len(data)])
            at += len(data)
            block.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                block.append("\t".join(map(str, row)))
                if len(block) == BLOCK_LINES:
                    flush()
        if out:
            if block:
                flush()
            out.close()
            with system.open_output_stream(f"{root}/{name}.dir", compression=None) as f:
                f.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["first_key", "file"])

    lines = captures.select("line_key", "file", "offset", "length").repartitionByRange(shards, "line_key").sortWithinPartitions("line_key")
    return sorted((r["first_key"], r["file"]) for r in lines.mapInArrow(write, "first_key string, file string").collect())


class _Shard:
    """One open index shard: its directory, and the block read last."""

    def __init__(self, system: fs.FileSystem, path: str):
        with system.open_input_stream(f"{path}.dir", compression=None) as f:
            self.directory = json.loads(f.read())
        self.firsts = [d[0] for d in self.directory]
        self.data, self.at, self.keys, self.lines = system.open_input_file(path), -1, [], []

    def find(self, key: str) -> Iterator[list[str]]:
        """All lines of a key; those of repeated rows can go on in the next blocks."""
        at = max(bisect_left(self.firsts, key) - 1, 0)
        while at < len(self.firsts) and self.firsts[at] <= key:
            if at != self.at:
                _, offset, length = self.directory[at]
                self.lines = [x.split("\t") for x in zlib.decompress(self.data.read_at(length, offset)).decode().split("\n")]
                self.at, self.keys = at, [x[0] for x in self.lines]
            yield from self.lines[bisect_left(self.keys, key) : bisect_right(self.keys, key)]
            at += 1


def find_captures(wanted: DataFrame, index: list[tuple[str, str]], folder: str) -> DataFrame:
    """All captures of each distinct row of ``wanted`` (page_id, url); rows without one are left out."""
    firsts = [k for k, _ in index]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [line_key(u, p) for p, u in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist())]
            shards = [max(bisect_right(firsts, k) - 1, 0) for k in keys]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(keys, pa.string()), pa.array(shards, pa.int32())], names=["page_id", "line_key", "shard"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        number, shard = -1, None
        for batch in batches:
            rows = []
            for page, key, n in zip(*(c.to_pylist() for c in batch.columns)):
                if n != number:
                    number, shard = n, _Shard(system, f"{root}/{index[n][1]}")
                rows += [(key, page, file, int(offset), int(length)) for _, file, offset, length in shard.find(key)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["line_key", "page_id", "file", "offset", "length"])

    keyed = wanted.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url")).distinct().mapInArrow(assign, "page_id long, line_key string, shard int")
    return keyed.repartition("shard").sortWithinPartitions("shard", "line_key").mapInArrow(find, CAPTURES) if index else keyed.limit(0).mapInArrow(find, CAPTURES)


def read_captures(found: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read records by range, file by file in order of offset, and check their payload digests.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to;
    ``with_payload`` adds payload (binary, NULL for revisits).
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, data = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch, rows = whole.slice(at, 512), []
                for page, file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("page_id", "file", "offset", "length"))):
                    if file != name:
                        name, data = file, system.open_input_file(f"{root}/{file}")
                    warc, http, payload = parse_record(gzip.decompress(data.read_at(length, offset)))
                    digest, first = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc.get("WARC-Refers-To")
                    if first is None and _digest(payload) != digest:
                        raise ValueError(f"record of page {page} in {file} is damaged")
                    row = (page, int(http["Content-Length"]), digest, warc["WARC-Type"], first and int(first.removeprefix("<urn:page:").removesuffix(">")))
                    rows.append((*row, payload if first is None else None) if with_payload else row)
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][: 5 + with_payload])

    return found.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_and_read(pages: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Archive all ``pages`` under ``folder``, index them, and read each back through the index."""
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    captures = write_archives(pages, folder)
    index = write_index(captures, folder)
    return read_captures(find_captures(pages, index, folder), folder, with_payload)

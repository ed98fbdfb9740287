"""Web archives with a two-level capture index.

Pages are written as WARC files, one gzip member per record, in the order in
which they come.  The index sorts the captures by reversed host and path into
files of compressed blocks.  Each index file has a sparse directory with the
first key of every block.  A request looks up the index file, then binary-
searches its directory, and reads only the byte ranges of the blocks and
records that it needs.

Files are named anew by every attempt of a task, and only names that a task
returned are used, so a lost executor leaves at most unused files behind.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.url_rules import host, host_key

#: Payloads below this many bytes are always stored in full.
LEAST_REVISIT = 1000
#: Captures in an index file (index files number MOST_PARTS at most) and in a block of it.
PART_CAPTURES, MOST_PARTS, BLOCK_CAPTURES = 4096, 2000, 256
#: Bytes after which a task begins a new archive file.
ARCHIVE_BYTES = 1 << 30


def capture_key(url: Column) -> Column:
    """Reversed host, then everything after it: ``net.example.a./path?x``."""
    return F.concat(host_key(host(url)), F.lit("/"), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit("")))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _record(page: dict) -> bytes:
    """One WARC record; a revisit holds the response's headers without its payload."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["record_type"] == "revisit"
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha1:{page['payload_digest']}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, root = _open(folder)
    out, name, at = None, "", 0
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            found = []
            for page in batch.slice(first, 200).to_pylist():
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record = gzip.compress(_record(page), 4, mtime=0)
                out.write(record)
                found.append({"key": page["key"], "file": name, "start": at, "length": len(record)})
                at += len(record)
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
    if out:
        out.close()


def _index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write one index file of compressed blocks and its directory for sorted captures."""
    system, root = _open(folder)
    name, directory, at, last, waiting = uuid.uuid4().hex, [], 0, "", []
    with system.open_output_stream(f"{root}/{name}.idx", compression=None) as out:

        def flush() -> None:
            nonlocal at
            block = gzip.compress(json.dumps(waiting).encode(), mtime=0)
            out.write(block)
            directory.append((waiting[0][0], at, len(block)))
            at += len(block)
            waiting.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.append(row)
                last = row[0]
                if len(waiting) == BLOCK_CAPTURES:
                    flush()
        if waiting:
            flush()
    if directory:
        with system.open_output_stream(f"{root}/{name}.dir", compression=None) as out:
            out.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pylist([{"part": name, "first": directory[0][0], "last": last}])


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html) as archives with an index into a new folder.

    A null html counts as empty.  Of pages with equal payloads of
    LEAST_REVISIT bytes or more, the one with the largest page_id is stored in
    full and the others as revisits of it.  Repeated rows and null URLs or ids
    get records of their own.  The folder must be one that all executors share.
    """
    system, root = _open(folder)
    for part in ("data", "index"):
        system.create_dir(f"{root}/{part}", recursive=True)
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("payload_digest"))
    long = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    repeated = long.groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    typed = rows.join(repeated, "payload_digest", "left").withColumn("refers_to", refers).withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
    captures = typed.select(capture_key(F.col("url")).alias("key"), "page_id", "url", "html", "payload_digest", "record_type", "refers_to")
    captures.mapInArrow(lambda b: _write(b, f"{folder}/data"), "key string, file string, start long, length long").write.parquet(f"{folder}/captures")

    stored = pages.sparkSession.read.schema("key string, file string, start long, length long").parquet(f"{folder}/captures")
    parts = min(MOST_PARTS, stored.count() // PART_CAPTURES + 1)
    ordered = stored.repartitionByRange(parts, "key", "file", "start").sortWithinPartitions("key", "file", "start")
    ordered.mapInArrow(lambda b: _index(b, f"{folder}/index"), "part string, first string, last string").write.parquet(f"{folder}/parts")


def _requests(batches: Iterator[pa.RecordBatch], parts: list[tuple[str, str, str]]) -> Iterator[pa.RecordBatch]:
    """The index files that can hold captures of each requested host."""
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]
    for batch in batches:
        found = []
        for prefix in batch["prefix"].to_pylist():
            for i in range(bisect_left(lasts, prefix), bisect_right(firsts, prefix + "\U0010ffff")):
                found.append({"part": parts[i][2], "prefix": prefix})
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("part", pa.string()), ("prefix", pa.string())]))


def _parse(record: bytes, payload: bool) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(body).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    own = lambda name: fields.get(name, "<urn:page:>")[10:-1] or None
    return {
        "page_id": own("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": own("WARC-Refers-To"),
        "payload_digest": digest, "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]), "payload": body if payload and response else None,
    }


_CAPTURE = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch], folder: str, payload: bool) -> Iterator[pa.RecordBatch]:
    system, root = _open(folder)
    files = lru_cache(32)(lambda name: system.open_input_file(f"{root}/{name}"))

    @lru_cache(4)
    def directory(part: str) -> list:
        return json.loads(system.open_input_file(f"{root}/index/{part}.dir").readall())

    @lru_cache(4)
    def block(part: str, start: int, length: int) -> list:
        return json.loads(gzip.decompress(files(f"index/{part}.idx").read_at(length, start)))

    for batch in batches:
        for part, prefix in zip(batch["part"].to_pylist(), batch["prefix"].to_pylist(), strict=True):
            blocks = directory(part)
            at = max(0, bisect_left(blocks, [prefix]) - 1)
            found = []
            while at < len(blocks) and (blocks[at][0] < prefix or blocks[at][0].startswith(prefix)):
                for key, name, start, length in block(part, *blocks[at][1:]):
                    if key.startswith(prefix):
                        found.append(_parse(files(f"data/{name}").read_at(length, start), payload))
                at += 1
                yield pa.RecordBatch.from_pylist(found, schema=_CAPTURE)
                found = []


def read_captures(spark: SparkSession, folder: str, hosts: DataFrame, payload: bool = True) -> DataFrame:
    """All captures of the given hosts (column host; '' for pages without one), one row per record.

    Columns: page_id and refers_to as text, url, record_type, payload_digest,
    payload_bytes, and payload, null for revisits or when not wanted.  Every
    payload read is checked against its digest.  Repeated hosts count once.
    """
    parts = sorted((r["first"], r["last"], r["part"]) for r in spark.read.schema("part string, first string, last string").parquet(f"{folder}/parts").collect())  # MOST_PARTS rows
    wanted = hosts.select(F.concat(host_key(F.col("host")), F.lit("/")).alias("prefix")).distinct()
    requests = wanted.mapInArrow(lambda b: _requests(b, parts), "part string, prefix string")
    grouped = requests.repartition(max(1, len(parts)), "part").sortWithinPartitions("part", "prefix")
    return grouped.mapInArrow(lambda b: _read(b, folder, payload), "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary")

"""Web archives (WARC 1.1) with a two-level capture index.

Every task writes its pages as gzip members of one archive file and reports
where each record lies. The index holds the captures sorted by reversed-host
URL key in compressed blocks, in files that hold a range of keys each; a
sparse directory at the end of each file keeps only each block's first key and
place. A lookup binary-searches the files' first keys, then the file's
directory, unpacks one block and reads just the record's byte range.

Files go through Arrow's file systems, so the folder may lie on any storage
all executors reach. A repeated task writes a new file, and only the files
named in the stored manifest count.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm.frames import sized, stored
from prlens.session import scratch_path

LEAST_REVISIT = 100  # payloads below this many bytes are always stored
BLOCK = 256  # captures per index block
TASK_BYTES = 1 << 22  # of packed records that a task reads back, up to MOST_TASKS tasks
MOST_TASKS = 10_000
_LENGTH = re.compile(rb"Content-Length: (\d+)")


def url_key(url: str | None) -> str:
    """Host labels in reverse, then path and query: sites and their subdomains lie together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder)) if ":" in folder else FileSystem.from_uri(f"file://{folder}")


def _packed(data: bytes) -> bytes:
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    return member.compress(data) + member.flush()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record, which holds the HTTP head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {' '.join((url or '').split())}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http if refers_to is not None else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class Capture:
    """A record read back; a revisit has no payload of its own."""

    page_id: int
    url: str
    record_type: str
    payload: bytes
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def parse_record(packed: bytes) -> Capture:
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    return Capture(number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], payload,
                   int(_LENGTH.search(http)[1]),
                   fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else sha256(payload).hexdigest(),
                   number("WARC-Refers-To") if revisit else None)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the manifest.

    A null html is an empty payload. Of pages with equal payloads of at least
    100 bytes the smallest id is stored and the others revisit it; rows that
    repeat that smallest id are stored again.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    # Rows are known by id and payload hash, as other payloads may share the id.
    pages = pages.withColumn("mark", F.xxhash64("payload"))
    digests = stored(pages.select("page_id", "mark", F.octet_length("payload").alias("n"), F.sha2("payload", 256).alias("digest")), "archive")
    copies = (digests.where(F.col("n") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    revisits = stored(digests.join(copies, "digest").where(F.col("page_id") != F.col("refers_to"))
                      .select("page_id", "mark", "refers_to").distinct(), "archive")
    source = pages.join(sized(revisits), ["page_id", "mark"], "left").select("page_id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        out, name, offset = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files.create_dir(base, recursive=True)
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                packed = _packed(_record(page_id, url, payload, sha256(payload).hexdigest(), refers_to))
                out.write(packed)
                rows.append((url_key(url), page_id, name, offset, len(packed)))
                offset += len(packed)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in _MANIFEST.types], schema=_MANIFEST)
        if out is not None:
            out.close()

    return stored(source.mapInArrow(write, "key string, page_id long, file string, at long, length long"), "archive")


_MANIFEST = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("at", pa.int64()), ("length", pa.int64())])
_DIRECTORY = pa.schema([("first_key", pa.string()), ("first_id", pa.int64()), ("index_file", pa.string()), ("at", pa.int64()), ("length", pa.int64()),
                        ("directory_at", pa.int64()), ("directory_length", pa.int64())])


def write_index(manifest: DataFrame, folder: str) -> DataFrame:
    """Write the sorted captures in compressed blocks and return the sparse directory.

    Each row of it also tells where its file keeps the directory of its own blocks.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        name, offset, waiting, places = f"{uuid.uuid4().hex}.cdx.z", 0, [], []
        out = None

        def flush(entries: list) -> None:
            nonlocal out, offset
            if out is None:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(f"{base}/{name}", compression=None)
            block = zlib.compress(json.dumps(entries).encode(), 6)
            out.write(block)
            places.append((entries[0][0], entries[0][1], name, offset, len(block)))
            offset += len(block)

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            while len(waiting) >= BLOCK:
                flush(waiting[:BLOCK])
                waiting = waiting[BLOCK:]
        if waiting:
            flush(waiting)
        if out is not None:
            own = zlib.compress(json.dumps([(key, page_id, at, length) for key, page_id, _, at, length in places]).encode(), 6)
            out.write(own)
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*(p + (offset, len(own)) for p in places))], schema=_DIRECTORY)

    ordered = manifest.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(write, "first_key string, first_id long, index_file string, at long, length long, directory_at long, directory_length long"), "archive")


def _read(files: FileSystem, path: str, at: int, length: int) -> bytes:
    with files.open_input_file(path) as f:
        return f.read_at(length, at)


def lookup(directory: list[tuple[str, str, int, int]], folder: str, url: str) -> list[Capture]:
    """Captures of one URL. ``directory``: (first_key, index_file, at, length), sorted by key."""
    files, base = _file_system(folder)
    key, found = url_key(url), []
    block = max(0, bisect_right(directory, key, key=lambda row: row[0]) - 1)
    while block > 0 and directory[block][0] == key:  # equal keys may begin in the block before
        block -= 1
    for first, name, at, length in directory[block:]:
        if first > key:
            break
        for k, _, file, start, size in json.loads(zlib.decompress(_read(files, f"{base}/{name}", at, length))):
            if k == key:
                found.append(parse_record(_read(files, f"{base}/{file}", start, size)))
    return found


def _entries(files: FileSystem, path: str, at: int, length: int) -> list[list]:
    return json.loads(zlib.decompress(_read(files, path, at, length)))


def read_pages(pages: DataFrame, directory: DataFrame, folder: str, tasks: int) -> DataFrame:
    """Look up the capture of each row of ``pages`` (page_id, url) by its URL key and id.

    Rows are sorted like the index, so that a task needs few of its blocks.
    Rows that share URL and id get one of their captures each; rows without
    a capture are left out.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    # One row per index file: its first key and the place of its directory.
    heads = (directory.groupBy("index_file", "directory_at", "directory_length").agg(F.min(F.struct("first_key", "first_id")).alias("first"))
             .select("first.first_key", "first.first_id", "index_file", "directory_at", "directory_length").orderBy("first_key", "first_id").collect())
    heads = [(r.first_key, r.first_id, r.index_file, r.directory_at, r.directory_length) for r in heads]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column(1).to_pylist()), pa.string()), batch.column(0)], ["key", "page_id"])

    def captures(files: FileSystem, base: str, wanted: tuple[str, int], held: dict) -> list[list]:
        """All index entries of one key and id; ``held`` has the directory and block read last."""
        head = heads[max(bisect_right(heads, wanted, key=lambda h: h[:2]) - 1, 0)]
        if held.get("file") != head[2]:
            held.update(file=head[2], blocks=_entries(files, f"{base}/{head[2]}", *head[3:]), at=None)
        found = []
        # The first of several equal entries may end the block before.
        for first_key, first_id, at, length in held["blocks"][max(bisect_left(held["blocks"], [*wanted]) - 1, 0):]:
            if (first_key, first_id) > wanted:
                break
            if held["at"] != at:
                held.update(at=at, entries=_entries(files, f"{base}/{head[2]}", at, length))
            start = bisect_left(held["entries"], [*wanted])
            stop = bisect_right(held["entries"], wanted, key=lambda e: (e[0], e[1]))
            found += held["entries"][start:stop]
        return found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        opened, held, before, left = {}, {}, None, []
        for batch in batches:
            places, rows = [], []
            for wanted in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != before:
                    before, left = wanted, captures(files, base, wanted, held)
                if left:
                    places.append(left.pop()[2:])
            for file, start, size in sorted(places):
                if file not in opened:
                    if len(opened) >= 64:
                        opened.pop(next(iter(opened))).close()
                    opened[file] = files.open_input_file(f"{base}/{file}")
                c = parse_record(opened[file].read_at(size, start))
                rows.append((c.page_id, c.payload_bytes, c.payload_digest, c.record_type, c.refers_to, c.url))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    if not heads:
        return pages.sparkSession.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
    wanted = pages.select(F.col("page_id").cast("long"), "url").mapInArrow(keys, "key string, page_id long")
    return (wanted.repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"))


def reading_tasks(manifest: DataFrame) -> int:
    """In how many tasks to read all records back."""
    return min(1 + (manifest.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES, MOST_TASKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the archives and look every page up in them."""
    folder = scratch_path(spark, "llm/archive")
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    manifest = write_archives(pages, folder)
    return read_pages(pages, write_index(manifest, folder), folder, reading_tasks(manifest))

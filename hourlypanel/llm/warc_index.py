"""WARC archives with a two-level capture index.

Every page becomes a compressed record of its own, so it can be read alone. The captures are sorted by
URL key, the host reversed, and cut into compressed blocks. A sparse directory holds the first key of each
block. A look-up finds the block by binary search in the directory, the capture by binary search in
the block, and then reads just the record's bytes from the archive.
"""

from __future__ import annotations

import base64
import gzip
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.files import open_folder, write_file
from hourlypanel.llm.shared import join_groups, stage, text_slices

#: Bytes after which a task closes an archive, and captures in one block of the index.
ARCHIVE_BYTES, BLOCK_CAPTURES = 32 << 20, 512


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's parts reversed, then path and query. Null gives the key of an empty URL."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")
    return F.concat(F.array_join(F.reverse(host), ","), F.lit(")"), F.regexp_extract(url, pattern, 2))


def make_record(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the response's headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {''.join((url or 'about:blank').split())}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of one compressed record: type, page_id, digest, refers_to, payload_bytes and payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    refers_to = fields.get("WARC-Refers-To")
    return {"type": fields["WARC-Type"], "page_id": int(fields["WARC-Record-ID"][10:-1]), "payload": payload,
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
            "refers_to": int(refers_to[10:-1]) if refers_to else None}


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of (page_id, url, html); return the captures: key, page_id, file, offset, size.

    Of pages with equal payloads the one with the smallest id is a response and the others revisit it. Rows that
    repeat an id and its payload are all responses or all revisits. A null page is empty. Ids are not null.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = join_groups(rows, first, "sha1", "page_id").withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, records, size = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal size
            name = write_file(folder, ".warc.gz", b"".join(records))
            batch = pa.RecordBatch.from_pylist([c | {"file": name} for c in captures], pa.schema(
                [("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64())]))
            captures.clear(), records.clear()
            size = 0
            return batch

        for batch, payloads in text_slices(batches, "html"):
            columns = (batch.column(c).to_pylist() for c in ("key", "page_id", "url", "sha1", "refers_to"))
            for key, page_id, url, sha1, refers_to, payload in zip(*columns, payloads):
                records.append(make_record(page_id, url, payload, sha1, refers_to, date))
                captures.append({"key": key, "page_id": page_id, "offset": size, "size": len(records[-1])})
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
        if records:
            yield close()

    keyed = rows.select(url_key(F.col("url")).alias("key"), "page_id", "url", "html", "sha1", "refers_to")
    return stage(keyed.mapInArrow(run, "key string, page_id long, file string, offset long, size long"), "warc-captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks; return the directory: part, key, page_id, file, offset, size of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, directory, size, held = TaskContext.get().partitionId(), [], [], 0, []

        def close() -> None:
            nonlocal size, held
            blocks.append(zlib.compress("\n".join(map(json.dumps, held)).encode()))
            directory.append({"part": part, "key": held[0][0], "page_id": held[0][1], "offset": size, "size": len(blocks[-1])})
            size, held = size + len(blocks[-1]), []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                if len(held) == BLOCK_CAPTURES:
                    close()
        if held:
            close()
        if blocks:
            name = write_file(folder, ".idx", b"".join(blocks))
            yield pa.RecordBatch.from_pylist([d | {"file": name} for d in directory], pa.schema(
                [("part", pa.int64()), ("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                 ("offset", pa.int64()), ("size", pa.int64())]))

    ordered = captures.select("key", "page_id", "file", "offset", "size").repartitionByRange("key", "page_id")
    return stage(ordered.sortWithinPartitions("key", "page_id").mapInArrow(
        run, "part long, key string, page_id long, file string, offset long, size long"), "warc-directory")


def _read_range(system, path: str, offset: int, size: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(size, offset)


def look_up(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Read the records of the wanted captures (url, page_id) from the archives.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and payload (empty for revisits).
    Captures that the index lacks give no row; a pair asked for twice gives two.
    """
    # One key per index file, of which there are as many as sorted partitions.
    firsts = sorted((r.key, r.page_id, r.part) for r in directory.groupBy("part").agg(
        F.min(F.struct("key", "page_id")).alias("k")).select("k.*", "part").collect())
    borders, parts = [f[:2] for f in firsts], [f[2] for f in firsts]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist())
            at = [parts[max(0, bisect_right(borders, p) - 1)] if parts else -1 for p in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int64())], ["key", "page_id", "part"])

    def find(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        system, path = open_folder(folder)
        entries = sorted(blocks.to_pylist(), key=lambda b: (b["key"], b["page_id"]))
        starts, found = [(b["key"], b["page_id"]) for b in entries], []
        open_block, captures = None, []
        for pair in sorted(zip(asked.column("key").to_pylist(), asked.column("page_id").to_pylist())) if entries else ():
            block = entries[max(0, bisect_right(starts, pair) - 1)]
            if block is not open_block:
                open_block = block
                data = zlib.decompress(_read_range(system, f"{path}/{block['file']}", block["offset"], block["size"]))
                captures = [json.loads(line) for line in data.split(b"\n")]
            at = bisect_left(captures, list(pair), key=lambda c: c[:2])
            if at < len(captures) and captures[at][:2] == list(pair):
                found.append(captures[at][2:])
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"file": pa.array(columns[0], pa.string()), "offset": pa.array(columns[1], pa.int64()),
                         "size": pa.array(columns[2], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, file = None, None
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for place in batch.slice(start, 64).to_pylist():
                    if place["file"] != name:
                        name, file = place["file"], system.open_input_file(f"{path}/{place['file']}")
                    r = parse_record(file.read_at(place["size"], place["offset"]))
                    rows.append({"page_id": r["page_id"], "payload_bytes": r["payload_bytes"], "payload_digest": r["digest"],
                                 "record_type": r["type"], "refers_to": r["refers_to"], "payload": r["payload"]})
                yield pa.RecordBatch.from_pylist(rows, kinds)

    asked = wanted.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"))
    places = asked.mapInArrow(assign, "key string, page_id long, part long").groupBy("part").cogroup(
        directory.groupBy("part")).applyInArrow(find, "file string, offset long, size long")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")

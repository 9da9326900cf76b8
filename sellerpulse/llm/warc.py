"""Web archives in ZIP packages: written in parallel, read by ranges.

A package holds two stored members: WARC records, each compressed on its own,
and an index with every record's place. A reader needs only the package's
directory and index to fetch any record, and never unpacks the rest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.session import written

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of a package after which a task begins another, and bytes that one task reads.
PACKAGE_BYTES, READ_BYTES = 1 << 30, 8 << 20
PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the response's headers but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head + payload if first is None else head
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"{PAGE}{page_id}"
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{PAGE}{page_id}>",
              "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if first is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE}{first}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def _write_package(rows: Iterator[tuple], path: str, date: str) -> int:
    """Writes records until the package is full or no row is left, and returns how many."""
    files, place = fs.FileSystem.from_uri(path)
    index, start = [], 0
    with files.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            for page_id, url, html, first in rows:
                packed = gzip.compress(_record(page_id, url, html or b"", first, date), 4, mtime=0)
                member.write(packed)
                entry = {"offset": str(start), "length": str(len(packed)), "filename": RECORDS}
                index.append(f"{PAGE}{page_id} {re.sub(r'\D', '', date)} {json.dumps(entry)}\n")
                start += len(packed)
                if start >= PACKAGE_BYTES:
                    break
        package.writestr(INDEX, "".join(sorted(index)))
    return len(index)


def first_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``first``, the smallest page with the same payload, for all pages but those first ones."""
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sums = written(pages.select("page_id", F.sha1(html).alias("sum"), F.octet_length(html).alias("bytes"))
                   .where(F.col("bytes") >= least_bytes), "payload-sums")
    first = sums.groupBy("sum", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return sums.join(first, ["sum", "bytes"]).where("page_id > first").select("page_id", "first").distinct()


def write_packages(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record for every page to packages in a shared folder.

    ``pages`` has ``page_id``, ``url`` and ``html``; a missing page is an empty
    one, a missing address becomes the page's own name. Of pages with equal payloads of
    at least ``least_bytes`` the smallest number has the response; the others revisit
    it. Pages without a number are left out. Returns the packages' ``path`` and number of ``records``. Each attempt
    of a task writes under a name of its own, and only finished ones are returned.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", "html")
    rows = (pages.join(first_pages(pages, least_bytes), "page_id", "left")
            .select(F.col("page_id").cast("long"), "url", F.col("html").cast("binary"), F.col("first").cast("long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        pages = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns, strict=True))
        number = 0
        while (row := next(pages, None)) is not None:
            path = f"{folder}/pages-{task.partitionId():05d}-{number:03d}-{task.taskAttemptId()}.wacz"
            records = _write_package(chain([row], pages), path, date)
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return written(rows.mapInArrow(run, "path string, records long"), "packages")


class Member(NamedTuple):
    start: int
    size: int


def members(file: pa.NativeFile) -> dict[str, Member]:
    """The stored members of a ZIP file and where their bytes lie, from its directory alone."""
    size = file.size()
    tail = file.read_at(min(size, 22 + 0xFFFF + 20), max(0, size - 22 - 0xFFFF - 20))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        large = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", large, 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, at = directory[at + 46 + name_size:][:extra_size], at + 46 + name_size + extra_size + note_size
        while len(extra) >= 4:  # sizes and places beyond 32 bits, in this order, where the plain field is full
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                whole, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (whole, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            local = struct.unpack("<HH", file.read_at(4, header + 26))
            found[name] = Member(header + 30 + sum(local), packed)
    return found


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each record of the packages begins, and its length."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, place = fs.FileSystem.from_uri(path)
            with files.open_input_file(place) as file:
                inside = members(file)
                lines = file.read_at(inside[INDEX].size, inside[INDEX].start).decode().splitlines()
            entries = [json.loads(line.split(" ", 2)[2]) for line in lines]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(entries),
                "start": pa.array([inside[e["filename"]].start + int(e["offset"]) for e in entries], pa.int64()),
                "length": pa.array([int(e["length"]) for e in entries], pa.int64())})


def parse_record(record: bytes) -> dict:
    """The fields of a record of a page. The digest of a response is that of the payload it has."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    number = {k: int(fields[k].strip("<>").removeprefix(PAGE)) if k in fields else None
              for k in ("WARC-Record-ID", "WARC-Refers-To")}
    return {"page_id": number["WARC-Record-ID"], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number["WARC-Refers-To"], "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": payload_digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _neighbours(batch: pa.RecordBatch) -> Iterator[tuple[str, int, list[int]]]:
    """Runs of records without a gap: their package, where they begin, and each one's length. A run is one read."""
    run, end = None, 0
    for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        if run and (path, start) == (run[0], end) and end + length - run[1] <= READ_BYTES:
            run[2].append(length)
        else:
            if run:
                yield run
            run = path, start, [length]
        end = start + length
    if run:
        yield run


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads records by their place; those of a task are neighbours."""
    path, file = None, None
    for batch in batches:
        for name, start, lengths in _neighbours(batch):
            if name != path:
                files, place = fs.FileSystem.from_uri(name)
                path, file = name, files.open_input_file(place)
            packed, at, rows = memoryview(file.read_at(sum(lengths), start)), 0, []
            for length in lengths:
                rows.append(parse_record(zlib.decompress(packed[at:at + length], 31)))
                at += length
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, READ)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, READ)


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of packages, given by ``path``.

    Returns one row per record: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload`` (null for a revisit), ``payload_bytes`` and
    ``payload_digest`` of the full payload. Records are dealt out by place, so many
    tasks read one package, each about ``READ_BYTES``.
    """
    places = written(packages.select("path").mapInArrow(_places, "path string, start long, length long"), "record-places")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    return (places.repartition(tasks, "path", F.floor(F.col("start") / READ_BYTES)).sortWithinPartitions("path", "start")
            .mapInArrow(_fetch, "page_id long, url string, record_type string, refers_to long, payload binary, "
                                "payload_bytes long, payload_digest string"))

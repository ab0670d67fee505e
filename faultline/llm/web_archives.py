"""Web pages in WARC records inside ZIP packages, written and read by Spark.

A package holds stored members only: ``archive/*.warc.gz`` with a compressed
record for each page, and ``indexes/*.cdxj`` that say where each record starts.
So a reader takes the directory from a package's end, the indexes from their
places, and then any range of records, and never extracts a member.

Pages with equal payloads share one response record, that of the greatest id;
the others become revisit records, which refer to it and hold no payload.

Packages are written by Spark's text writer, as it commits whole files from
tasks that succeed. It ends every row by a line feed: between members, where a
ZIP file may hold anything, and at the end, where the directory declares it as
its comment. Rows are a few MB, so a package of any size passes through a task
in little memory. They are read through Arrow's file systems (local or mounted
folders, HDFS, S3, GCS).

A null payload is an empty one, and a null address is left out. Every row gives
one record, repeated rows and null ids included. Line breaks in an address are
dropped. Other columns are not read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import time
import zipfile
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from faultline.llm.arrow_text import bound_batches
from faultline.sources.workspace import stored_copy

# Compressed records in one member, and in one read.
MEMBER_BYTES = 8 * 1024 * 1024
RANGE_BYTES = 8 * 1024 * 1024

# Packages read by one task.
TASK_BYTES = 64 * 1024 * 1024

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """What is known of a page besides its payload; ``digest`` is the payload's SHA-1 in hexadecimal."""

    name: str
    uri: str | None
    digest: str
    size: int
    refers_to: str | None


def record(page: Capture, payload: bytes | None, date: str) -> bytes:
    """One uncompressed WARC record; without a payload, a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}\r\n\r\n".encode() + (payload or b"")
    fields = {
        "WARC-Type": REVISIT if page.refers_to else RESPONSE, "WARC-Record-ID": page.name, "WARC-Date": date, "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page.digest)).decode(), "WARC-Refers-To": page.refers_to,
        "WARC-Profile": page.refers_to and SAME_PAYLOAD, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Rows:
    """What a package's rows hold so far: a file that is only ever written on."""

    def __init__(self):
        self.held, self.position = [], 0

    def write(self, data: bytes) -> int:
        self.held.append(bytes(data))
        self.position += len(data)
        return len(data)

    def tell(self) -> int:
        return self.position

    def flush(self) -> None:
        pass

    def take(self) -> bytes:
        """The next row; a line feed follows it in the file."""
        row = b"".join(self.held)
        self.held, self.position = [], self.position + 1
        return row


def package(pages: Iterable[tuple[Capture, bytes | None]], date: str, member_bytes: int = MEMBER_BYTES) -> Iterator[bytes]:
    """The rows of one package with a record for each page; none without pages."""
    rows = _Rows()
    archive = zipfile.ZipFile(rows, "w", zipfile.ZIP_STORED)
    archive.comment = b"\n"
    records, lines, size = [], [], 0
    stamp = re.sub("[^0-9]", "", date)

    def close_member() -> bytes:
        name = f"{len(archive.filelist) // 2:05}"
        archive.writestr(zipfile.ZipInfo(f"archive/{name}.warc.gz"), b"".join(records))
        entries = sorted(f"{key} {stamp} {json.dumps(entry | {'filename': f'{name}.warc.gz'})}\n" for key, entry in lines)
        archive.writestr(zipfile.ZipInfo(f"indexes/{name}.cdxj"), "".join(entries))
        return rows.take()

    for page, payload in pages:
        data = gzip.compress(record(page, payload, date), 6, mtime=0)
        lines.append(((page.uri or "-").replace(" ", "%20"), {"url": page.uri, "digest": page.digest, "offset": size, "length": len(data)}))
        records.append(data)
        size += len(data)
        if size >= member_bytes:
            yield close_member()
            records, lines, size = [], [], 0
    if records:
        yield close_member()
    if archive.filelist:
        archive.start_dir = rows.tell()  # the directory follows the last row's line feed
        archive.close()
        yield rows.take().removesuffix(b"\n")


def _record_name(id_col: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(F.col(id_col).cast("string")), F.lit("")), F.lit(">"))


def page_id(name: str | Column) -> Column:
    """The id, as text, of the page that a record was written for; null for null ids and other names."""
    return F.url_decode(F.nullif(F.regexp_extract(name, "^<urn:page:(.*)>$", 1), F.lit("")))


def captures(pages: DataFrame, id_col: str, url_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """(name, uri, digest, size, refers_to, payload): a row for each page, with a payload unless it revisits another.

    Payloads of fewer than ``least_bytes`` are kept with every page. Copies of a payload are combined
    before they are shuffled, and only narrow rows are joined.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, "[\r\n]", "").alias("uri"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    large = F.col("size") >= least_bytes
    kinds = stored_copy(rows.filter(large).groupBy("digest", "size", "id", "uri").agg(F.count("*").alias("n")))
    shared = stored_copy(kinds.groupBy("digest", "size").agg(F.max(F.struct("id", "uri")).alias("first"), F.sum("n").alias("copies")).filter("copies > 1"))
    # Of the pages like the first, one is the response.
    revisits = kinds.join(shared, ["digest", "size"]).withColumn("n", F.col("n") - F.struct("id", "uri").eqNullSafe(F.col("first")).cast("int"))
    revisits = revisits.withColumn("copy", F.explode(F.expr("array_repeat(0, cast(n as int))"))).withColumn("first_id", F.col("first.id"))
    responses = rows.filter(large).groupBy("digest", "size").agg(F.max(F.struct("id", "uri", "payload")).alias("page")).select("digest", "size", "page.*")
    responses = responses.unionByName(rows.filter(~large)) if least_bytes else responses
    described = [_record_name("id").alias("name"), "uri", "digest", "size"]
    return responses.select(*described, F.lit(None).cast("string").alias("refers_to"), "payload").unionByName(
        revisits.select(*described, _record_name("first_id").alias("refers_to"), F.lit(None).cast("binary").alias("payload"))
    )


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0, date: str | None = None,
) -> None:
    """Write a record for every page to packages in the new ``folder``, one package for each partition.

    ``date`` is the time of capture (``2024-01-31T00:00:00Z``), now by default.
    """
    bound_batches(pages.sparkSession)
    date = date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((Capture(*row[:-1]), row[-1]) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for row in package(rows, date):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], names=["row"])

    rows = captures(pages, id_col, url_col, payload_col, least_bytes).mapInArrow(write, "row binary")
    rows.select(F.col("row").cast("string")).write.options(lineSep="\n", compression="none", maxRecordsPerFile=0).text(folder)


class Member(NamedTuple):
    """A stored member: its name, and where its data lies in the package."""

    name: str
    start: int
    size: int


END, END_64, LOCATOR_64, ENTRY, LOCAL = "<4s4H2LH", "<4sQ2H2L4Q", "<4sLQL", "<4s6H3L5H2L", "<4s5H3L2H"
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF


def _unpack(layout: str, data: bytes, at: int, mark: bytes) -> tuple:
    if at < 0 or data[at : at + 4] != mark:
        raise ValueError("not a ZIP file, or a damaged one")
    return struct.unpack_from(layout, data, at)[1:]


def members(file: pa.NativeFile) -> list[Member]:
    """The members of a package by its directory, in the ZIP64 form where numbers are large."""
    size = file.size()
    tail_start = max(0, size - struct.calcsize(END) - FULL_16 - struct.calcsize(LOCATOR_64))
    tail = file.read_at(size - tail_start, tail_start)
    at = tail.rfind(b"PK\5\6")
    while at > 0 and at + struct.calcsize(END) + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)  # these bytes stood in the comment
    _, _, _, count, length, start, _ = _unpack(END, tail, at, b"PK\5\6")
    if count == FULL_16 or FULL_32 in (length, start):
        _, end_64, _ = _unpack(LOCATOR_64, tail, at - struct.calcsize(LOCATOR_64), b"PK\6\7")
        *_, count, length, start = _unpack(END_64, file.read_at(struct.calcsize(END_64), end_64), 0, b"PK\6\6")
    directory, at, found = file.read_at(length, start), 0, []
    for _ in range(count):
        _, _, _, method, _, _, _, packed, whole, name_size, extra_size, comment_size, _, _, _, offset = _unpack(ENTRY, directory, at, b"PK\1\2")
        name_at = at + struct.calcsize(ENTRY)
        name = directory[name_at : name_at + name_size].decode("utf-8")
        wide = _wide_numbers(directory[name_at + name_size : name_at + name_size + extra_size])
        whole, packed, offset = (next(wide) if n == FULL_32 else n for n in (whole, packed, offset))
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed as a whole, so it can't be read in ranges")
        *_, own_name, own_extra = _unpack(LOCAL, file.read_at(struct.calcsize(LOCAL), offset), 0, b"PK\3\4")
        found.append(Member(name, offset + struct.calcsize(LOCAL) + own_name + own_extra, packed))
        at = name_at + name_size + extra_size + comment_size
    return found


def _wide_numbers(extra: bytes) -> Iterator[int]:
    """The 64-bit numbers of an entry, for those that its 32-bit fields can't hold."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, list[int]]]:
    """Runs of adjacent records by the indexes of a package: where each run starts, and its records' lengths."""
    found = members(file)
    starts = {m.name.removeprefix("archive/"): m.start for m in found}
    for index in (m for m in found if m.name.startswith("indexes/")):
        entries = [json.loads(line.split(b" ", 2)[2]) for line in file.read_at(index.size, index.start).splitlines()]
        places = sorted((starts[e["filename"]] + int(e["offset"]), int(e["length"])) for e in entries)
        run, first, end = [], 0, 0
        for start, length in places:
            if run and (start != end or end - first >= range_bytes):
                yield first, run
                run = []
            if not run:
                first = start
            run.append(length)
            end = start + length
        if run:
            yield first, run


def open_package(path: str) -> pa.NativeFile:
    """A package at a path as Spark lists it."""
    if re.match("file:|/", path):
        return fs.LocalFileSystem().open_input_file(re.sub("^file:(//)?(?=/)", "", path))
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def _fields(lines: str) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines.split("\r\n")[1:])}


RECORDS = "record_id string, target_uri string, record_type string, refers_to string, payload_digest string, payload_bytes long, intact boolean, payload binary"


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORDS`` for one uncompressed record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head.decode("utf-8"))
    payload = block[: int(fields["content-length"])]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        answer, _, payload = payload.partition(b"\r\n\r\n")
        size = int(_fields(answer.decode("latin-1")).get("content-length", len(payload)))
    digest, intact = fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    if fields["warc-type"] == REVISIT:
        payload = None
    else:
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        digest, intact, size = own, digest in ("", own), len(payload)
    return fields["warc-record-id"], fields.get("warc-target-uri"), fields["warc-type"], fields.get("warc-refers-to"), digest, size, intact, payload


def read_packages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the packages in ``folder``, with the columns of ``RECORDS``.

    ``payload_digest`` is the SHA-1 in base32 and ``payload_bytes`` the length of the whole payload, also of a
    revisit, whose ``payload`` is null. ``intact`` says whether a payload still has the digest that it was written
    with. Without ``payloads``, none leave the task that reads them. An empty folder gives no rows.
    """
    packages = spark.read.format("binaryFile").load(folder).select("path", "length").filter("length > 0")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with open_package(path) as file:
                runs = [{"path": path, "first": first, "lengths": lengths} for first, lengths in ranges(file)]
            yield pa.RecordBatch.from_pylist(runs, pa.schema({"path": pa.string(), "first": pa.int64(), "lengths": pa.list_(pa.int64())}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first, lengths in (run for batch in batches for run in zip(*(c.to_pylist() for c in batch.columns))):
            with open_package(path) as file:
                data = memoryview(file.read_at(sum(lengths), first))
            ends = list(accumulate(lengths))
            records = [parse_record(gzip.decompress(data[end - length : end])) for end, length in zip(ends, lengths)]
            columns = [list(c) for c in zip(*records)]
            if not payloads:
                columns[-1] = [None] * len(records)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(RECORDS))
    size = packages.agg(F.sum("length")).first()[0] or 0
    runs = packages.mapInArrow(locate, "path string, first long, lengths array<long>")
    return runs.repartition(max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)).mapInArrow(read, RECORDS)

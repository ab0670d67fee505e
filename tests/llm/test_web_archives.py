"""Web archives: pages come back as written, and packages are ordinary ZIP files."""

from __future__ import annotations

import base64
import glob
import hashlib
import io
import zipfile
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.llm import web_archives
from faultline.llm.queries import archived_pages

# Made-up pages: nulls, line breaks in an address, copies, long and empty payloads.
PAGES = [
    (1, "http://a.example/x y", "<p>é 中</p>"), (2, None, "same"), (3, "http://b.example/\r\nWARC-Type: x", "same"), (4, "http://c.example", None), (5, "", ""),
    (6, "http://d.example", "\r\n\r\n"), (7, "http://e.example", "long " * 200_000), (8, "http://f.example", "same"), (None, "http://g.example", "no id"), (8, "http://f.example", "same"),
]


@pytest.fixture()
def pages(spark):
    rows = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return rows.withColumns({c: F.lit("x") for c in ("id", "uri", "digest", "size", "payload", "first", "copies", "name", "refers_to")})


def test_pages_come_back(spark, pages, scratch_dir):
    folder = f"{scratch_dir}/packages"
    web_archives.write_packages(pages, folder, date="2024-01-31T00:00:00Z")
    found = web_archives.read_packages(spark, folder).withColumn("id", web_archives.page_id(F.col("record_id")).cast("long")).collect()
    assert sorted(str(r.id) for r in found) == sorted(str(p[0]) for p in PAGES)
    last = {payload or "": max(p[0] or 0 for p in PAGES if (p[2] or "") == (payload or "")) for _, _, payload in PAGES}
    payloads = {p[0]: p[2] or "" for p in PAGES}
    for r in found:
        payload = payloads[r.id]
        assert r.payload_bytes == len(payload.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        if r.record_type == "response":
            assert bytes(r.payload).decode() == payload and r.intact and (r.id or 0) == last[payload]
        else:
            assert r.payload is None and r.refers_to == f"<urn:page:{last[payload]}>"
    assert sum(r.record_type == "response" for r in found) == len(last)
    assert {r.id: r.target_uri for r in found}[3] == "http://b.example/WARC-Type: x"
    for path in glob.glob(f"{folder}/part-*"):
        assert zipfile.ZipFile(path).testzip() is None


def test_small_payloads_stay_with_their_pages(spark, pages, scratch_dir):
    web_archives.write_packages(pages, f"{scratch_dir}/packages", least_bytes=5)
    found = web_archives.read_packages(spark, f"{scratch_dir}/packages", payloads=False)
    assert found.filter("record_type = 'revisit'").count() == 0 and found.filter("payload is not null").count() == 0 and found.count() == len(PAGES)


def test_archived_pages_equal_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    last = {}
    for r in rows:
        last[r.html] = max(last.get(r.html, -1), r.page_id)
    expected = set()
    for r in rows:
        data, first = (r.html or "").encode(), last[r.html]
        kind = ("response", None) if first == r.page_id else ("revisit", first)
        expected.add((r.page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    assert {tuple(r) for r in archived_pages(spark, sf0001).collect()} == expected


def test_no_pages(spark, pages, scratch_dir):
    web_archives.write_packages(pages.limit(0), f"{scratch_dir}/packages")
    assert web_archives.read_packages(spark, f"{scratch_dir}/packages").count() == 0


def test_more_members_than_a_plain_directory_counts():
    capture = lambda i: web_archives.Capture(f"<{i}>", None, "00" * 20, 1, None)
    data = b"".join(row + b"\n" for row in web_archives.package(((capture(i), b"x") for i in range(33_000)), "2024", member_bytes=1))
    file = pa.BufferReader(data)
    found = web_archives.members(file)
    plain = zipfile.ZipFile(io.BytesIO(data))
    assert [m.name for m in found] == plain.namelist() and len(found) == 66_000
    assert file.read_at(found[-1].size, found[-1].start) == plain.read(found[-1].name)


def test_ranges_cover_all_records_and_stay_bounded():
    pages = [(web_archives.Capture(f"<{i}>", None, "00" * 20, 1, None), bytes([i])) for i in range(100)]
    file = pa.BufferReader(b"".join(row + b"\n" for row in web_archives.package(pages, "2024", member_bytes=4000)))
    runs = list(web_archives.ranges(file, range_bytes=1000))
    assert sum(len(lengths) for _, lengths in runs) == 100 and max(sum(lengths[:-1]) for _, lengths in runs) < 1000
    assert all(file.read_at(2, first + end - length) == b"\x1f\x8b" for first, lengths in runs for end, length in zip(accumulate(lengths), lengths))


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        web_archives.members(pa.BufferReader(b"no package" * 10))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("archive/a.warc", "x" * 99)
    with pytest.raises(ValueError):
        web_archives.members(pa.BufferReader(packed.getvalue()))

"""Tests for round-tripping ZIP-packaged WARC archives and reading packages from other tools."""

import base64
import gzip
import hashlib
import json
import random
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tillhouse.llm import web_archives, zip_directory
from tillhouse.sources.lookups import create_lookup_table

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)


def read_archive_records(packages_df):
    records_df = web_archives.read_records(web_archives.locate_records(packages_df))
    return web_archives.resolve_revisits(records_df).collect()


def make_resource_record(payload):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (
            len(payload),
            payload,
        )
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    # Synthetic pages, some of which contain WARC or ZIP syntax.
    large_html = random.Random(0).randbytes(1_500_000).hex()
    responses = [
        (2, "http://a.example/é x\r\nWARC-Type: revisit", "<p>é</p>"),
        (3, None, None),
        (5, "http://b.example/", "\r\n\r\nWARC/1.1\r\nPK\x05\x06"),
        (6, "http://c.example/", large_html),
        (6, "http://c.example/", large_html),
    ]
    revisits = {
        (9, "http://d.example/", "<p>é</p>"): 2,
        (4, "", ""): 3,
        (None, "x", large_html): 6,
    }
    pages_df = create_lookup_table(
        spark, [*responses, *revisits], PAGES_SCHEMA
    ).withColumn("payload", F.lit(1))
    packages_df = web_archives.write_packages(
        pages_df, f"{tmp_path}/a b", CAPTURE_TIME, package_records=2
    )

    def make_expected_record(page, refers_to=None):
        payload = (page[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page[0],
            "revisit" if refers_to else "response",
            refers_to,
            digest,
            len(payload),
        )

    records = read_archive_records(packages_df)
    assert Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes)
        for r in records
    ) == Counter(
        [
            *map(make_expected_record, responses),
            *(make_expected_record(*item) for item in revisits.items()),
        ]
    )
    html_by_id = {page[0]: page[2] or "" for page in [*responses, *revisits]}
    assert all(
        record.payload.decode() == html_by_id[record.page_id] for record in records
    )
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*/*.zip")
    )


def test_small_payloads_are_not_deduplicated_and_entries_can_be_filtered(
    spark, tmp_path
):
    pages_df = create_lookup_table(
        spark, [(i, f"http://a.example/{i}", "same") for i in range(9)], PAGES_SCHEMA
    )
    web_archives.write_packages(
        pages_df, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=5
    )
    (tmp_path / "left-by-a-lost-task.zip").write_bytes(b"PK\x03\x04")
    ranges_df = web_archives.locate_records(
        web_archives.list_packages(spark, str(tmp_path))
    )
    records = web_archives.read_records(
        ranges_df.filter(F.col("url").endswith("/7"))
    ).collect()
    assert [(r.page_id, r.record_type, r.payload) for r in records] == [
        (7, "response", b"same")
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    packages_df = web_archives.write_packages(
        create_lookup_table(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME
    )
    assert read_archive_records(packages_df) == []


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"é/first": b"one" * 9, "empty": b"", "packed": b"three" * 600_000}
    with zipfile.ZipFile(tmp_path / "p.zip", "w") as package:
        package.comment = b"PK\x05\x06 in a comment that is long enough to mislead"
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\x06\x06" in (tmp_path / "p.zip").read_bytes()) == zip64
    with zip_directory.open_file(str(tmp_path / "p.zip")) as package:
        assert contents == {
            name: zip_directory.open_range(package, start, size, method).read()
            for name, method, start, size in zip_directory.read_directory(package)
        }


def test_reads_indexed_and_unindexed_members(spark, tmp_path):
    first, second = (
        gzip.compress(make_resource_record(text)) for text in (b"one", b"two")
    )
    byte_ranges = [(0, len(first)), (len(first), len(second)), (0, len(first))]
    entries = [
        {"filename": "a.warc.gz", "offset": str(offset), "length": str(length)}
        for offset, length in byte_ranges
    ]
    index = "".join(f"key 2024 {json.dumps(entry)}\n" for entry in entries)
    with zipfile.ZipFile(tmp_path / "p.zip", "w") as package:
        package.writestr("archive/a.warc.gz", first + second)
        package.writestr(
            "archive/b.warc",
            make_resource_record(b"three") + make_resource_record(b"four"),
        )
        package.writestr(
            "archive/c.warc", make_resource_record(b"five"), zipfile.ZIP_DEFLATED
        )
        package.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
    records = read_archive_records(
        create_lookup_table(spark, [[str(tmp_path / "p.zip")]], "package string")
    )
    assert (
        sorted(record.payload for record in records)
        == b"five four one three two".split()
    )


def test_truncated_package_error_includes_file_name(spark, tmp_path):
    (tmp_path / "short.zip").write_bytes(b"PK\x03\x04" + bytes(100))
    packages_df = create_lookup_table(
        spark, [[str(tmp_path / "short.zip")]], "package string"
    )
    with pytest.raises(PythonException, match="short.zip: not a ZIP file"):
        web_archives.list_members(packages_df).collect()

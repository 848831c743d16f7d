"""Tests for writing and range-reading zipped WARC packages. All pages are synthetic."""

import gzip
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from spinmart.frames import create_small_df
from spinmart.llm import files, jobs, warc
from spinmart.llm.warc_writer import write_packages
from spinmart.llm.zip_directory import CorruptArchiveError, read_directory
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, run_sql_on_pages
from tests.support import assert_same_rows, without_broadcasts


def pages_frame(spark, rows):
    return create_small_df(spark, rows, page_id="bigint", url="string", html="string")


def make_third_party_record(url, body):
    """Build a third-party-style WARC 1.0 record with a folded field and no HTTP header."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_sample_pages_match_sql(spark, sample_dir):
    result_df = jobs.archive_pages(spark, sample_dir).drop("url")
    assert_same_rows(result_df, run_sql_on_pages("archived_pages", sample_dir))


def test_edge_case_pages_round_trip(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        generate_prose(1, 600_000),
    ]
    urls = {
        0: None,
        1: "",
        2: "http://a.test/x y\r\nWARC-Type: revisit",
        3: "https://é.test/音",
    }
    rows = [
        (n, urls.get(n, f"http://a.test/{n}"), body) for n, body in enumerate(bodies)
    ]
    pages_df = pages_frame(spark, rows).withColumns(
        {"payload": lit(1), "digest": lit(2)}
    )
    packages_df = write_packages(
        pages_df.coalesce(1), str(tmp_path / "a b"), records_per_package=5
    )
    assert sorted(row.records for row in packages_df.collect()) == [4, 5, 5]
    records = warc.read_packages(packages_df).orderBy("page_id").collect()
    assert [bytes(r.payload) for r in records] == [
        (body or "").encode() for body in bodies
    ]
    assert {record.record_type for record in records} == {"response"}
    escaped_url = "http://a.test/x%20y%0D%0AWARC-Type:%20revisit"
    assert [record.url for record in records[:4]] == ["about:blank"] * 2 + [
        escaped_url,
        urls[3],
    ]


def test_duplicates_of_at_least_100_bytes_become_revisits_of_min_id(spark, tmp_path):
    short_body, long_body = "x" * 99, "é" * 50
    rows = [
        (1, "u", short_body),
        (2, "u", short_body),
        (None, "u", long_body),
        (3, "first", long_body),
    ]
    rows += [(3, "first", long_body), *((n, f"u{n}", long_body) for n in range(4, 400))]
    with without_broadcasts(spark):
        records_df = warc.read_packages(
            write_packages(pages_frame(spark, rows), str(tmp_path))
        )
        resolved_df = warc.resolve_revisits(records_df).withColumn(
            "html", col("payload").cast("string")
        )
        expected = [
            (n, *(("revisit", 3) if (n or 0) > 3 else ("response", None)), html)
            for n, _, html in rows
        ]
        assert_same_rows(
            resolved_df.select("page_id", "record_type", "refers_to", "html"), expected
        )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert revisits_df.agg(F.max(length("payload"))).first()[0] == 0
    assert warc.resolve_revisits(revisits_df).filter("payload IS NOT NULL").isEmpty()


def test_empty_input_returns_no_records(spark, tmp_path):
    packages_df = write_packages(pages_frame(spark, []), str(tmp_path))
    assert warc.resolve_revisits(warc.read_packages(packages_df)).collect() == []


def test_packages_are_valid_zip_and_only_requested_ranges_are_read(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", generate_prose(n, 40_000)) for n in range(6)]
    packages_df = write_packages(pages_frame(spark, rows).coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.zip")
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1")
            == 6
        )

    # Corrupt the second record to verify that reading a different record is unaffected.
    locations_df = warc.locate_records(packages_df)
    with open(path, "r+b") as file:
        file.seek(locations_df.filter("url LIKE '%/1'").first().offset + 50)
        file.write(bytes(100))
    fetched_df = warc.fetch_records(locations_df.filter("url LIKE '%/4'"))
    assert [bytes(record.payload).decode() for record in fetched_df.collect()] == [
        rows[4][2]
    ]
    with pytest.raises(
        Exception, match=f"{path.name}: a record cannot be decompressed"
    ):
        warc.fetch_records(locations_df).collect()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_packages(spark, tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    bodies = {f"http://b.test/{n}": f"body {n}\r\n\r\n".encode() * n for n in range(6)}
    records = [make_third_party_record(*page) for page in bodies.items()]
    indexed_records = [gzip.compress(record) for record in records[:2]]
    index = [
        {
            "url": url,
            "filename": "a.warc.gz",
            "offset": str(offset),
            "length": str(len(record)),
        }
        for url, offset, record in zip(
            bodies, (0, len(indexed_records[0])), indexed_records
        )
    ]
    lines = "\n".join(
        ["!meta 0 {}", *(f"key 2020 {json.dumps(entry)}" for entry in index)]
    )
    with zipfile.ZipFile(tmp_path / "site.wacz", "w") as package:
        package.comment = b"a comment with a false signature PK\x05\x06" + bytes(30)
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("indexes/index.cdx.gz", gzip.compress(lines.encode()))
        package.writestr("archive/a.warc.gz", b"".join(indexed_records))
        package.writestr(
            "archive/b.warc.gz", b"".join(map(gzip.compress, records[2:4]))
        )
        package.writestr("archive/ç.warc", b"".join(records[4:]))
    assert (b"PK\x06\x06" in (tmp_path / "site.wacz").read_bytes()) == zip64
    packages_df = warc.list_packages(spark, str(tmp_path))
    actual = warc.read_packages(packages_df.union(packages_df)).collect()
    assert sorted((record.url, bytes(record.payload)) for record in actual) == list(
        bodies.items()
    )


def test_reads_zip_member_beyond_4_gib_offset(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far.txt", "content")
    with files.open_random_access(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert (
            member.header_offset == 5 << 30
            and b"".join(member.blocks(file)) == b"content"
        )


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a package" * 9])
def test_rejects_file_without_central_directory(content):
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(content))

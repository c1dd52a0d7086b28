"""Test web archives against Python's zipfile and gzip. All pages are synthetic, and any corruption is deliberate."""

import gzip
import hashlib
import io
import json
import zipfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from leadledger.llm import queries
from leadledger.llm.archive_reader import read_index, read_records, resolve_revisits
from leadledger.llm.archive_writer import write_archives
from leadledger.llm.zip_directory import (
    ArchiveError,
    data_offset,
    read_directory,
    stream_member,
)
from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
ZIP_MEMBERS = {"a.txt": b"first" * 100, "dir/é.bin": bytes(3_000_000), "empty": b""}


def build_zip(members, deflated=(), comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def build_third_party_package():
    """Return ZIP members that mimic another tool's output: gzipped and uncompressed WARC files and indexes."""

    def build_warc_record(body):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{body}\r\nContent-Length: {len(body)}"
        return f"{header}\r\n\r\n{body}\r\n\r\n".encode()

    def build_index_line(body, filename, offset, data):
        fields = {
            "url": f"urn:{body}",
            "filename": filename,
            "offset": str(offset),
            "length": len(data),
        }
        return f"key 20250101000000 {json.dumps(fields)}\n".encode()

    record_one = gzip.compress(build_warc_record("one"))
    record_two = gzip.compress(build_warc_record("two"))
    record_three = build_warc_record("three")
    index_blocks = [
        b"!meta 0 {}\n",
        build_index_line("one", "a.warc.gz", 0, record_one),
        build_index_line("two", "a.warc.gz", len(record_one), record_two),
    ]
    return {
        "indexes/first.cdx.gz": b"".join(map(gzip.compress, index_blocks)),
        "archive/a.warc.gz": record_one + record_two,
        "archive/b.warc": record_three,
        "indexes/second.cdx": build_index_line(
            "three", "b.warc", 0, record_three
        ).rstrip(),
    }


@pytest.fixture(params=[False, True], ids=["plain", "zip64"])
def zip64(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    return request.param


def test_central_directory_locates_every_member(zip64):
    content = build_zip(
        ZIP_MEMBERS,
        deflated=["dir/é.bin"],
        comment=b"PK\x05\x06 a comment that looks like a record",
    )
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    members = read_directory(file)
    assert {
        member.name: b"".join(stream_member(file, member)) for member in members
    } == ZIP_MEMBERS
    assert content[data_offset(file, members[0]) :].startswith(ZIP_MEMBERS["a.txt"])


def test_reads_directory_when_member_count_requires_zip64():
    assert (
        len(
            read_directory(
                pa.BufferReader(build_zip({str(i): b"" for i in range(66_000)}))
            )
        )
        == 66_000
    )


def test_corrupt_zip_raises_archive_error():
    content = build_zip(ZIP_MEMBERS)
    for corrupted in (b"", b"PK", content[:-5], content[100:]):
        with pytest.raises(ArchiveError):
            read_directory(pa.BufferReader(corrupted))
    file = pa.BufferReader(content.replace(b"first", b"frost", 1))
    with pytest.raises(ArchiveError, match="checksum"):
        list(stream_member(file, read_directory(file)[0]))


def test_reads_third_party_package(spark, tmp_path, zip64):
    (tmp_path / "crawl.zip").write_bytes(
        build_zip(build_third_party_package(), deflated=["indexes/second.cdx"])
    )
    records_df = read_records(read_index(spark, str(tmp_path)))
    expected = [
        (f"urn:{body}", "resource", None, body.encode())
        for body in ("one", "three", "two")
    ]
    assert (
        collect_sorted_rows(records_df, "url", "record_type", "page_id", "payload")
        == expected
    )


def test_reads_only_selected_records(spark, tmp_path):
    members = build_third_party_package()
    members["archive/a.warc.gz"] = bytes(10) + members["archive/a.warc.gz"][10:]
    (tmp_path / "crawl.wacz").write_bytes(build_zip(members))
    index_df = read_index(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_records(index_df.filter("url = 'urn:two'")), "payload"
    ) == [(b"two",)]
    with pytest.raises(PythonException, match="crawl.wacz"):
        read_records(index_df).collect()


def test_rejects_deflated_warc_members(spark, tmp_path):
    (tmp_path / "crawl.wacz").write_bytes(
        build_zip(build_third_party_package(), deflated=["archive/b.warc"])
    )
    with pytest.raises(PythonException, match="not stored uncompressed"):
        read_index(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, tmp_path, like_a_cluster):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 200_000
    cases = [
        (-1, "http://example.org/a b\r\nWARC-Type: revisit", at_threshold, None),
        *(
            (page_id, f"https://www.example.org/{page_id}", at_threshold, -1)
            for page_id in range(100, 140)
        ),
        (None, None, at_threshold, -1),
        (1, None, None, None),
        (2, "", "", None),
        (3, "http://example.org/語", below_threshold, None),
        (4, "not a url", below_threshold, None),
        (5, "http://example.org/twice", "y" * 100, None),
        (5, "http://example.org/twice", "y" * 100, None),
        (6, "http://example.org/thrice", "y" * 100, 5),
        (7, "http://example.org/long", warc_like_html, None),
    ]
    output_dir = tmp_path / "a folder"
    pages_df = table(spark, [(*case[:3], "own") for case in cases], PAGES_SCHEMA)
    packages = write_archives(pages_df, str(output_dir), package_bytes=4_000).collect()
    assert len(packages) == len(list(output_dir.iterdir())) > 3

    records_df = resolve_revisits(
        read_records(read_index(spark, str(output_dir))), "payload"
    )
    expected = [
        (
            page_id,
            "response" if original_id is None else "revisit",
            original_id,
            (html or "").encode(),
        )
        for page_id, _, html, original_id in cases
    ]
    assert_same_rows(
        records_df.select("page_id", "record_type", "refers_to", "payload").collect(),
        expected,
    )
    assert collect_sorted_rows(records_df.filter("page_id = -1"), "url") == [
        ("http://example.org/a%20b%0D%0AWARC-Type:%20revisit",)
    ]

    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            index = package.read("indexes/index.cdxj").splitlines()
            assert index == sorted(index)
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert (
        resolve_revisits(
            read_records(read_index(spark, str(tmp_path))), "payload"
        ).collect()
        == []
    )


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.execute(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archived_pages(spark, sample_dir).collect(), expected)

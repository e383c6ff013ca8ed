"""Exact round-trip tests for WARC files and the archive, using synthetic pages and corruption."""

import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tabwright import UnfitData
from tabwright.llm import archive, jobs, warc
from tabwright.llm.archive import Archive
from tests.llm.corpus import (
    sort_rows,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "head binary, payload binary"


def make_record(
    record_type: bytes, payload: bytes, http_header: bytes = b""
) -> tuple[bytes, bytes]:
    """Build a record with unusual header case and spacing, as a third-party tool might write it."""
    content_type = (
        b"application/http;msgtype=response" if http_header else b"text/plain"
    )
    header_template = (
        b"WARC/1.0\r\nwarc-type:  %s \r\ncontent-type:%s\r\ncontent-length: %d\r\n\r\n"
    )
    return (
        header_template % (record_type, content_type, len(http_header + payload))
        + http_header,
        payload,
    )


def read_with_reference_parser(path: Path) -> list[tuple[dict, bytes]]:
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    records = []
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        lines = iter(stream.readline, b"\r\n")
        fields = dict(line.decode().strip().split(": ", 1) for line in lines)
        records.append((fields, stream.read(int(fields["Content-Length"]))))
        assert stream.read(4) == b"\r\n\r\n"
    return records


def listed(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_third_party_files_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"WARC/1.0\r\nContent-Length: 1\r\n",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(6000)
    ]
    payloads += [
        rng.randbytes(3_000_000) + b"\r\n\r\n" + rng.randbytes(2_000_000),
        b"\r\n",
    ]
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        make_record(b"response", payload, rng.choice([http_header, b""]))
        for payload in payloads
    ]
    serialized = [head + payload + b"\r\n\r\n" for head, payload in records]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(serialized[:50]))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, serialized[50:]))
    )

    stored_archive = Archive.of_records(
        warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert stored_archive.payloads.count() == len(set(payloads))
    warc.write_warc(stored_archive.records(), f"{tmp_path}/out")
    assert collect_sorted_rows(warc.read_warc(spark, f"{tmp_path}/out")) == sorted(
        records
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [make_record(b"resource", b"x" * size) for size in (0, 1, 1 << 24, 300)]
    records_df = spark.createDataFrame(
        [(head, payload or None) for head, payload in records], RECORD_SCHEMA
    )
    warc.write_warc(records_df.coalesce(1), f"{tmp_path}/out [1]")

    (path,) = (tmp_path / "out [1]").glob("part-*")
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert path.name.endswith(".warc.gz")
    assert [*filter(None, members)] == [
        head + payload + b"\r\n\r\n" for head, payload in records
    ]
    assert collect_sorted_rows(
        warc.read_warc(spark, rf"{tmp_path}/out \[1\]")
    ) == sorted(records)


def test_large_duplicate_pages_become_revisits_of_highest_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(i, "https://a.test/", large_html) for i in (3, 9, 9, -1, None)]
    pages += [
        (4, None, small_html),
        (5, "", small_html),
        (6, "x\r\nWARC-Type: revisit", None),
        (7, "é ", ""),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    warc.write_warc(
        Archive.of_pages(pages_df, f"{tmp_path}/archive").records(), f"{tmp_path}/out"
    )

    actual = collect_sorted_rows(
        warc.describe_records(warc.read_warc(spark, f"{tmp_path}/out"))
    )
    expected = (
        listed(i, html, 9 if html == large_html and i != 9 else None)
        for i, _, html in pages
    )
    assert [row[:5] for row in actual] == sort_rows(expected)

    written_records = [
        record
        for path in tmp_path.glob("out/*.gz")
        for record in read_with_reference_parser(path)
    ]
    bodies = {
        fields.get("Page-ID"): block.split(b"\r\n\r\n", 1)[1]
        for fields, block in written_records
    }
    assert len(written_records) == len(pages)
    assert (bodies["9"], bodies["3"], bodies["5"]) == (
        large_html.encode(),
        b"",
        small_html.encode(),
    )


@pytest.mark.parametrize("damage", ["payload", "address"])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, damage):
    valid_archive = Archive.of_records(
        spark.createDataFrame([(b"h", b"p")], RECORD_SCHEMA), f"{tmp_path}/good"
    )
    valid_archive.heads.write.parquet(f"{tmp_path}/bad/heads")
    valid_archive.payloads.withColumn(damage, lit(b"other")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    with pytest.raises(PySparkException, match="lost or changed"):
        Archive(spark, f"{tmp_path}/bad").records().collect()


def test_hash_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address_of", lambda _: lit(b"same").alias("address"))
    records = spark.createDataFrame([(b"", b"a"), (b"", None)], RECORD_SCHEMA)
    with pytest.raises(UnfitData, match="same SHA-256"):
        Archive.of_records(records, str(tmp_path))


@pytest.mark.parametrize(
    "damaged", [b"not a record\r\n\r\n", make_record(b"resource", b"x" * 99)[0]]
)
def test_malformed_file_raises(spark, tmp_path, damaged):
    (tmp_path / "a.warc").write_bytes(damaged)
    with pytest.raises(PySparkException, match="WARC"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []


def test_job_lists_every_sample_page(spark, tables):
    expected = sorted(
        listed(*page) for page in read_sample_rows(tables, "pages", "page_id", "html")
    )
    assert [
        row[:5] for row in collect_sorted_rows(jobs.archive_pages(spark, tables))
    ] == expected

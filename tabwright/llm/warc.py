"""Read and write WARC 1.1 records and files.

Each record is a row with two binary columns. ``head`` holds the raw bytes of the WARC header, plus
the HTTP header if the record contains an HTTP message. ``payload`` holds the remaining bytes.
All I/O uses Spark's built-in reader and writer, so any file system Spark supports will work and
task retries do not produce duplicate output.
"""

import gzip
import itertools
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tabwright.llm.batches import (
    to_python_list,
    flatten_bytes,
    make_text_udf,
    slice_by_bytes,
)
from tabwright.llm.tables import low_disk_usage, materialize, join_aggregates
from tabwright.sources import files

EPOCH = datetime.fromtimestamp(0, UTC)

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_LEVEL = 6
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def build_page_headers(
    pages: DataFrame, min_revisit_bytes: int, fetched_at: datetime
) -> DataFrame:
    """Build a ``(head, address)`` row for each page, deduplicating payloads by content address.

    ``pages`` must have the columns ``page_id``, ``url``, ``address``, ``sha1`` and ``size``.
    Among pages of at least ``min_revisit_bytes`` that share an address, the one with the highest id
    becomes the response record. The rest become revisit records, whose address is null because
    they have no payload.
    """
    records = pages.withColumn("url", _escape_uri("url"))
    records = records.withColumn("record_id", _record_id("page_id", "url", "address"))
    by_address = records.filter(col("size") >= min_revisit_bytes).groupBy("address")
    canonical = by_address.agg(
        F.max(struct("page_id", "url", "record_id")).alias("last")
    )
    is_revisit = expr("last IS NOT NULL AND NOT page_id <=> last.page_id")

    date = lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("last.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("last.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    head = (
        concat(_format_header("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head")
    )
    address = when(~is_revisit, col("address")).alias("address")
    return join_aggregates(records, canonical, "address", "left").select(head, address)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to a new directory as ``*.warc.gz`` files, one per partition.

    As the standard recommends, each record is a separate gzip member, so other tools can index a
    file and seek to a record by offset. Null payloads are treated as empty. Files are renamed in
    the final step, so the output is not complete until this function returns.
    """

    def compress(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            map(_gzip_without_last_byte, to_python_list(raw_records)), pa.binary()
        )

    record = concat("head", coalesce("payload", lit(b"")), lit(_HEADER_TERMINATOR))
    members = records.select(make_text_udf(compress, "binary")(record).cast("string"))
    with low_disk_usage(records.sparkSession):
        members.write.text(path, compression="none", lineSep="\0")
    files.change_extension(records.sparkSession, path, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a directory's ``*.gz`` and ``*.warc`` files, failing on malformed input.

    Compressed files are streamed and can be any size. Uncompressed files are loaded whole.
    """
    compressed = spark.read.text(
        path, pathGlobFilter="*.gz", lineSep=_HEADER_TERMINATOR.decode()
    )
    uncompressed = spark.read.text(path, pathGlobFilter="*.warc", wholetext=True)
    fragment = concat(col("value").cast("binary"), lit(_HEADER_TERMINATOR)).alias(
        "piece"
    )
    columns = xxhash64("_metadata.file_path").alias("file"), fragment

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in itertools.groupby(_file_chunks(batches), itemgetter(0)):
            yield from _parse_records(map(itemgetter(1), chunks))

    fragments = compressed.select(*columns).union(uncompressed.select(*columns))
    return fragments.mapInArrow(parse, "head binary, payload binary")


def field(name: str) -> Column:
    """Extract a WARC header field from each record, or null if it is missing or empty."""
    header = substring_index(col("head").cast("string"), _HEADER_TERMINATOR.decode(), 1)
    value = regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's metadata, including the size and SHA-1 of its payload.

    A revisit record reports the payload of the response it references, and that response's page id
    in ``refers_to``. If the response is missing, these columns are null.
    """
    metadata = records.select(
        field("Page-ID").try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("response_id"),
    )
    metadata = materialize(metadata)
    is_revisit = expr("record_type <=> 'revisit'")
    originals = metadata.filter(~is_revisit)
    responses = originals.selectExpr(
        "record_id AS response_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = metadata.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = revisits.join(responses.distinct(), "response_id", "left")
    return originals.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _escape_uri(url_col: str) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection."""
    uri = coalesce(nullif(url_col, lit("")), lit("about:blank"))
    for char in "\r\n\t ":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so record ids are deterministic across runs."""
    digest = md5(concat_ws(" ", *columns))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero
    for records of 16 MiB or more, so an empty member is appended in that case.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0)[:-1] if member[-1] else member[:-1]


def _file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield the contents of a task's files in order, as (file id, chunk) pairs."""
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        boundaries = [0, *np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1, len(batch)]
        for start, stop in itertools.pairwise(boundaries):
            fragments = batch["piece"][start:stop]
            for chunk_slice in slice_by_bytes(fragments):
                yield file_ids[start], flatten_bytes(fragments[chunk_slice])[
                    0
                ].tobytes()


def _parse_records(chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Split one file into records by Content-Length, so payloads can contain arbitrary bytes."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if records := list(iter(lambda: _pop_record(buffer), None)):
            yield pa.record_batch(list(zip(*records)), names=["head", "payload"])
    if buffer.strip():
        raise ValueError(f"a WARC file ends inside the record {bytes(buffer[:200])!r}")


def _pop_record(buffer: bytearray) -> tuple[bytes, bytes] | None:
    """Remove and return the first record in ``buffer``, or return None if it is incomplete."""
    header_end = buffer.find(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
    if header_end < len(_HEADER_TERMINATOR) or buffer.isspace():
        return None
    header = bytes(buffer[:header_end])
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if not length_match or not header.startswith(b"WARC/"):
        raise ValueError(f"not a WARC header: {header[:200]!r}")
    end = header_end + int(length_match[1])
    if len(buffer) < end + len(_HEADER_TERMINATOR):
        return None
    if not buffer.startswith(_HEADER_TERMINATOR, end):
        raise ValueError(f"a WARC record is not as long as it says: {header[:200]!r}")
    start = header_end
    if _HTTP_CONTENT_TYPE_PATTERN.search(header):
        start = min(
            buffer.find(_HEADER_TERMINATOR, header_end) + len(_HEADER_TERMINATOR), end
        )
    record = bytes(buffer[:start]), bytes(buffer[start:end])
    del buffer[: end + len(_HEADER_TERMINATOR)]
    return record

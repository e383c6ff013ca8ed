"""A content-addressed archive of WARC records.

    archive/
        payloads/   (address, payload): deduplicated payloads, keyed by SHA-256
        heads/      (head, address): the exact header bytes of every record

Digests are verified on both write and read. Payloads are deduplicated by byte equality, and writing
fails on a hash collision. Reading rehashes every payload and fails if one is missing or corrupted.
``heads`` is written last, so its presence marks the archive as complete.

A null payload or page is treated as empty, and a null URL becomes ``about:blank``. Every input row
produces a record, including duplicates. A page with a null id ranks below all others.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    unhex,
    when,
)

from tabwright.errors import UnfitData
from tabwright.llm import warc
from tabwright.llm.tables import low_disk_usage, materialize


@dataclass(frozen=True)
class Archive:
    """A content-addressed WARC archive stored in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def of_records(cls, records: DataFrame, path: str) -> Self:
        """Write ``(head, payload)`` records, such as ``read_warc`` output, to a new archive."""
        filled_df = records.select(
            "head", coalesce("payload", lit(b"")).alias("payload")
        )
        headers = filled_df.select("head", _address_of("payload"))
        return cls(records.sparkSession, path)._filled(
            headers, filled_df.select("payload")
        )

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 1000,
        fetched_at: datetime = warc.EPOCH,
    ) -> Self:
        """Write one record per ``(page_id, url, html)`` row to a new archive.

        Among pages with identical payloads of at least ``min_revisit_bytes``, all but the one with
        the largest id become revisit records. This step compares digests to avoid shuffling pages.
        """
        payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
        encoded_df = pages.select("page_id", "url", payload)
        metadata_cols = sha1("payload").alias("sha1"), length("payload").alias("size")
        digests = materialize(
            encoded_df.select("page_id", "url", _address_of("payload"), *metadata_cols)
        )
        headers = warc.build_page_headers(digests, min_revisit_bytes, fetched_at)
        return cls(pages.sparkSession, path)._filled(
            headers, encoded_df.select("payload")
        )

    @property
    def payloads(self) -> DataFrame:
        """The deduplicated ``(address, payload)`` table."""
        return self._table("payloads", "address binary, payload binary")

    @property
    def heads(self) -> DataFrame:
        """The ``(head, address)`` table. ``address`` is null for records without a payload."""
        return self._table("heads", "head binary, address binary")

    def records(self) -> DataFrame:
        """Reconstruct the original ``(head, payload)`` records, byte for byte."""
        joined_df = self.heads.filter("address IS NOT NULL").join(
            self.payloads, "address", "left"
        )
        error_message = concat(
            lit("the archive's payload is lost or changed: "), F.hex("address")
        )
        digest_matches = _address_of("payload") == col("address")
        verified = when(digest_matches, col("payload")).otherwise(
            raise_error(error_message)
        )
        header_only_df = self.heads.filter("address IS NULL").select("head", lit(b""))
        return joined_df.select("head", verified.alias("payload")).union(header_only_df)

    def _filled(self, headers: DataFrame, payloads: DataFrame) -> Self:
        with low_disk_usage(self.spark):
            distinct_df = payloads.distinct().select(_address_of("payload"), "payload")
            distinct_df.write.parquet(f"{self.path}/payloads")
            if self.payloads.groupBy("address").count().filter("count > 1").count():
                raise UnfitData("two different payloads have the same SHA-256")
            headers.write.parquet(f"{self.path}/heads")
        return self

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def _address_of(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256)).alias("address")

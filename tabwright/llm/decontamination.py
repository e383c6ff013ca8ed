"""Detect benchmark contamination in a corpus using a distributed positional inverted index.

The corpus is split into segments of a few megabytes, and word positions are stored in one posting
list per segment and term. Posting lists therefore stay bounded as the corpus grows, even for
frequent terms. The index is independent of the benchmark, so it can be built once and reused.

A search joins the posting lists with the benchmark's terms. Each window of a benchmark item starts
from its rarest term's list and intersects the other lists, shifted by their offsets in the window.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. They are
compared exactly, not by hash. A null text has no words. Every corpus row is a separate document,
even if its id is null or duplicated. Items that share an id count as one, and an item with a null
id contributes to ``n_hit`` but is omitted from ``item_ids``. Empty tables produce no matches.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from tabwright.functions.frames import column
from tabwright.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    limit_arrow_batch_size,
    concat_ranges,
    split_words,
    make_text_udf,
    slice_by_bytes,
)
from tabwright.llm.postings import PostingLists, build_postings, merge_spans
from tabwright.llm.tables import (
    hash_bucket,
    explode_buckets,
    select_id_and_text,
    low_disk_usage,
    materialize,
    anti_join_ids,
)
from tabwright.session import generate_temp_path

SEGMENT_BYTES = 6 << 20
BLOCK_BYTES = 1 << 20

# For benchmarks up to this size, broadcast the terms to avoid a shuffle join with the postings.
_MAX_BROADCAST_BYTES = 16 << 20

# Each row is a posting list, or a document if term is null. The empty term stores document lengths.
_POSTINGS_SCHEMA = (
    "segment long, term binary, gaps binary, doc_no long, doc_id long, n_words long"
)
_DOCUMENT_KEY = ["segment", "doc_no"]


@dataclass(frozen=True)
class SearchSettings:
    """Match criteria for benchmark items, and the amount of benchmark text per task.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. It
    matches where its words appear in order, with at most ``slop`` intervening words in total.
    """

    window: int = 10
    slop: int = 0
    key: str = "item_id"
    text: str = "text"
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index of a corpus, stored as Parquet."""

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        key: str = "doc_id",
        text: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Index a corpus without a shuffle, writing to a new ``path`` or a shared temp path."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = itertools.count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"], segment_bytes):
                    yield from _index_segment(
                        next(segment_ids), batch[chunk]
                    ).to_batches()

        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        path = path or generate_temp_path(spark, "word-index")
        texts = select_id_and_text(docs, key, text).selectExpr(
            "bigint(doc_id) AS doc_id", "text"
        )
        with low_disk_usage(spark):
            texts.mapInArrow(index_partition, _POSTINGS_SCHEMA).write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """``(segment, doc_no, doc_id, n_words)`` for every indexed row."""
        return self.entries.filter("doc_no IS NOT NULL").select(
            *_DOCUMENT_KEY, "doc_id", "n_words"
        )

    def matches(
        self, items: DataFrame, search: SearchSettings = SearchSettings()
    ) -> DataFrame:
        """Return ``(doc_id, item_id, first_word, last_word)``, merging overlapping matches."""
        spans = self._spans(items, search).join(self.documents, _DOCUMENT_KEY)
        return spans.select("doc_id", "item_id", "first_word", "last_word")

    def contamination(
        self, items: DataFrame, search: SearchSettings = SearchSettings()
    ) -> DataFrame:
        """Return ``(doc_id, n_words, n_hit, item_ids)`` per document.

        ``n_hit`` is the number of words covered by at least one match.
        """
        by_position = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
            "first_word", "last_word"
        )
        prev_end = F.max("last_word").over(
            by_position.rowsBetween(Window.unboundedPreceding, -1)
        )
        n_new_words = col("last_word") - greatest(col("first_word") - 1, prev_end)
        spans = self._spans(items, search).withColumn(
            "added", greatest(n_new_words, lit(0))
        )
        hits = spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum("added").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return self.documents.join(hits, _DOCUMENT_KEY, "left").selectExpr(
            "doc_id",
            "n_words",
            "nvl(n_hit, 0) AS n_hit",
            "nvl(item_ids, array()) AS item_ids",
        )

    def _spans(self, items: DataFrame, search: SearchSettings) -> DataFrame:
        """Find matching spans, searching each (segment, benchmark block) pair in a bounded task."""
        items = (
            select_id_and_text(items, search.key, search.text)
            .toDF("item_id", "text")
            .distinct()
        )
        n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_blocks = n_bytes // search.block_bytes + 1
        items = items.withColumn("block", hash_bucket(n_blocks, "item_id", "text"))

        def tokenize(texts: pa.Array) -> pa.Array:
            words = split_words(texts, ASCII_NON_ALPHANUMERIC)
            return pa.ListArray.from_arrays(words.bounds, words.terms.take(words.ids))

        def search_group(postings: pa.Table, block_items: pa.Table) -> pa.Table:
            return _search_segment(postings, block_items, search.window, search.slop)

        item_terms = array_append(
            make_text_udf(tokenize, "array<binary>")("text"), lit(b"")
        )
        terms = items.select("block", explode(item_terms).alias("term")).distinct()
        if n_bytes <= _MAX_BROADCAST_BYTES:
            terms = broadcast(terms)
        postings = self.entries.select("segment", "term", "gaps").join(terms, "term")
        segments = self.documents.filter("doc_no = 0")
        group_keys = segments.select(
            col("segment").alias("at"), explode_buckets(n_blocks).alias("block")
        )
        cogrouped = postings.groupBy("segment", "block").cogroup(
            group_keys.join(items, "block").groupBy("at", "block")
        )
        item_type = items.schema["item_id"].dataType.simpleString()
        schema = f"segment long, doc_no long, item_id {item_type}, first_word long, last_word long"
        return cogrouped.applyInArrow(search_group, schema)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    search: SearchSettings = SearchSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows whose own text matches any window of a benchmark item, preserving all columns."""
    row_id = xxhash64(column(key), column(text)).alias("doc_id")
    rows = docs.select(row_id, column(text).alias("text"), struct("*").alias("row"))
    matched_ids = (
        PositionalIndex.build(rows).matches(items, search).select("doc_id").distinct()
    )
    return anti_join_ids(rows, "doc_id", materialize(matched_ids)).select("row.*")


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    words = split_words(docs["text"], ASCII_NON_ALPHANUMERIC)
    n_words = np.diff(words.bounds)
    parts = (
        {"term": words.terms, "gaps": build_postings(words)},
        {"term": [b""], "gaps": [n_words.astype("<u4").tobytes()]},
        {"doc_no": np.arange(len(docs)), "doc_id": docs["doc_id"], "n_words": n_words},
    )
    rows = pa.concat_tables(map(pa.table, parts), promote_options="default")
    return rows.add_column(0, "segment", pa.repeat(segment_id, len(rows)))


def _search_segment(
    entries: pa.Table, items: pa.Table, window: int, slop: int
) -> pa.Table:
    """Return the merged spans where the items' windows match the documents of one segment."""
    terms = entries["term"].combine_chunks()
    gaps = entries["gaps"].combine_chunks()
    n_words = np.frombuffer(gaps[terms.index(b"").as_py()].as_py(), "<u4")
    doc_ends = np.cumsum(n_words, dtype=np.int64)
    postings = PostingLists.read(gaps)
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    term_to_list = (
        pc.index_in(words.terms, terms).fill_null(-1).to_numpy().astype(np.int64)
    )

    spans = [np.empty((3, 0), np.int64)]
    for item_indices, phrases in _iter_query_windows(words, term_to_list, window):
        for phrase, first, last in postings.occurrences(phrases, slop):
            same_doc = doc_ends.searchsorted(first, "right") == doc_ends.searchsorted(
                last, "right"
            )
            spans.append(
                merge_spans(np.array([item_indices[phrase], first, last])[:, same_doc])
            )
    item_idx, first, last = merge_spans(np.hstack(spans))
    doc_no = doc_ends.searchsorted(first, "right")
    doc_start = (doc_ends - n_words)[doc_no]
    return pa.table(
        {
            "segment": pa.repeat(entries["segment"][0], len(item_idx)),
            "doc_no": doc_no,
            "item_id": items["item_id"].take(item_idx),
            "first_word": first - doc_start,
            "last_word": last - doc_start,
        }
    )


def _iter_query_windows(
    words: Words, term_to_list: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the item indices and posting list indices of distinct windows, batched by length.

    Windows containing a term with no posting list are skipped.
    """
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        items = np.flatnonzero(widths == width)
        counts = lengths[items] - width + 1
        positions = concat_ranges(words.bounds[items], counts)[:, None] + np.arange(
            width
        )
        rows = np.column_stack(
            [np.repeat(items, counts), term_to_list[words.ids[positions]]]
        )
        rows = np.unique(rows[(rows >= 0).all(axis=1)], axis=0)
        yield rows[:, 0], rows[:, 1:]

"""Aggregations with matrix-valued state.

Pairwise column statistics would need thousands of SQL aggregates, but only a few matrix products
per Arrow batch. Each task reduces its partition to a fixed-size summary.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

import tabwright
from tabwright.functions import sql
from tabwright.session import get_reducer_count

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(tabwright)

SERIALIZED_SUMMARY_SCHEMA = "key bigint, summary binary"


class Mergeable(Protocol):
    """A partial aggregate, stored as a named tuple of numbers and arrays."""

    def merge(self, other: Self) -> Self:
        """Return the combined summary of both sets of rows."""


S = TypeVar("S", bound=Mergeable)


def reduce_blocks(
    df: DataFrame,
    columns: Sequence[str],
    summary_type: type[S],
    summarize: Callable[[np.ndarray], Iterable[tuple[int, S]]],
) -> dict[int, S]:
    """Summarize each block of rows and merge the summaries by key.

    ``summarize`` receives a matrix of doubles with nulls as NaN, and yields summaries for a few
    integer keys, such as fold numbers. A second stage merges the per-task summaries incrementally,
    so the number collected to the driver depends on cluster size rather than table size.
    """

    def merge_by_key(summaries: Iterable[tuple[int, S]]) -> dict[int, S]:
        totals: dict[int, S] = {}
        for key, summary in summaries:
            totals[key] = totals[key].merge(summary) if key in totals else summary
        return totals

    def merge_and_serialize(
        summaries: Iterable[tuple[int, S]],
    ) -> Iterator[pa.RecordBatch]:
        for key, summary in merge_by_key(summaries).items():
            yield pa.record_batch(
                {"key": [key], "summary": [pickle.dumps(tuple(summary))]}
            )

    def deserialize(rows: Iterable) -> Iterator[tuple[int, S]]:
        return (
            (row["key"], summary_type(*pickle.loads(row["summary"]))) for row in rows
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_as_matrix(batch) for batch in batches if batch.num_rows)
        return merge_and_serialize(
            pair for block in blocks for pair in summarize(block)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            deserialize(row for batch in batches for row in batch.to_pylist())
        )

    numeric_df = df.selectExpr(
        *(f"{sql.as_double(name)} AS _{i}" for i, name in enumerate(columns))
    )
    partials_df = numeric_df.mapInArrow(
        summarize_partition, SERIALIZED_SUMMARY_SCHEMA
    ).withColumn("task", spark_partition_id())
    shuffled_df = partials_df.repartition(get_reducer_count(df.sparkSession), "task")
    return merge_by_key(
        deserialize(
            shuffled_df.mapInArrow(merge_partials, SERIALIZED_SUMMARY_SCHEMA).collect()
        )
    )


def column_means(block: np.ndarray) -> np.ndarray:
    """Return column means, clipped so that centring a constant column gives exact zeros."""
    return np.clip(block.mean(axis=0), block.min(axis=0), block.max(axis=0))


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [values.to_numpy(zero_copy_only=False) for values in batch.columns]
    ).T

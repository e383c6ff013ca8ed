"""Bin training data into cached blocks and aggregate over them.

A tree only compares values with split thresholds, so one byte per value is enough. Rows are binned
once, and later scans process whole blocks with vectorized operations instead of row by row.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.blocks import SERIALIZED_SUMMARY_SCHEMA
from tabwright.functions.frames import column
from tabwright.models.splits import FOLD
from tabwright.session import cached

# Sample size for finding candidate thresholds, as in MLlib. Splits are then evaluated on all rows.
_BINNING_SAMPLE_SIZE = 10_000

_BLOCK_ROWS = 100_000
_ROWS_PER_SLICE = 500_000
_MAX_ROWS_PER_SLICE = 10_000_000
_MOST_BYTES_TO_COLLECT = 2**20

# Up to this many thresholds, a vectorized linear scan is faster than a binary search per value.
_MAX_LINEAR_SEARCH_CUTS = 64

_BINS_COLUMN = "_bins"

R = TypeVar("R")


@dataclass
class Block:
    """Binned rows from one task. ``bins`` has one row per feature; ``number`` is the block id."""

    number: tuple[int, int]
    bins: np.ndarray
    target: np.ndarray
    folds: np.ndarray | None = None
    _sides: dict = field(default_factory=dict, init=False)
    _pairs: dict = field(default_factory=dict, init=False)

    def at_most(self, feature: int, cut: int) -> np.ndarray:
        """Return a packed bitmask of the rows whose bin for ``feature`` is at most ``cut``."""
        if (feature, cut) not in self._sides:
            self._sides[feature, cut] = np.packbits(self.bins[feature] <= cut)
        return self._sides[feature, cut]

    def in_pairs(self, n_bins: int) -> np.ndarray:
        """Return joint bin indices, with one row per feature pair: (0, 1), (2, 3) and so on."""
        if n_bins not in self._pairs:
            first_bins = self.bins[:-1:2].astype(np.min_scalar_type(n_bins**2))
            self._pairs[n_bins] = first_bins * n_bins + self.bins[1::2]
        return self._pairs[n_bins]


@dataclass(frozen=True)
class BinnedRows:
    """A dataset of ``n_rows`` rows stored as ``blocks``, with each feature's bin edges in ``cuts``.

    Each task processes one slice of the blocks for one group (``team``) of trees. Every slice emits
    its own partial sums, so there are only as many slices as the cores need. Spare cores are used
    for additional tree groups.

    ``cuts_without`` holds, per fold and feature, the indices of the cuts computed with that fold
    held out. ``target_of``, if set, overrides each block's target on read.
    """

    blocks: DataFrame
    cuts: list[np.ndarray]
    cuts_without: list[list[np.ndarray]]
    n_rows: int
    n_slices: int
    n_teams: int
    target_of: Callable[[Block], np.ndarray] | None = None

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield a cached copy of the dataset, so ``target_of`` is only applied once."""
        target_of = self.target_of

        def update_targets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group_id, block in _deserialize_blocks(batches, target_of):
                serialized = pickle.dumps(
                    (block.number, block.bins, block.target, block.folds)
                )
                yield pa.record_batch({"team": [group_id], "block": [serialized]})

        with cached(
            self.blocks.mapInArrow(update_targets, "team bigint, block binary")
        ) as cached_df:
            yield replace(self, blocks=cached_df, target_of=None)

    def rows_from(
        self, n_trees: int, map_fn: Callable[[Block, int], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to every (block, tree index) pair and return the resulting rows."""
        n_groups, target_of = self.n_teams, self.target_of

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group_id, block in _deserialize_blocks(batches, target_of):
                yield from (
                    map_fn(block, i) for i in range(group_id, n_trees, n_groups)
                )

        return self.blocks.mapInArrow(map_blocks, schema)

    def add_up(
        self,
        shapes: Mapping[int, tuple[int, ...]],
        dtype: type,
        add: Callable[[Block, int, np.ndarray], None],
        finalize: Callable[[int, np.ndarray], R],
    ) -> dict[int, R]:
        """Aggregate all blocks in a single scan and collect one result per key.

        ``add`` accumulates a block into a key's array, and ``finalize`` turns the merged array into
        the result. Unless the arrays are small, they are merged and finalized on the executors.
        """
        key_groups = [
            group.tolist() for group in np.array_split(list(shapes), self.n_teams)
        ]
        target_of = self.target_of

        def serialize(results: Mapping[int, object]) -> Iterator[pa.RecordBatch]:
            for key, result in results.items():
                yield pa.record_batch({"key": [key], "summary": [pickle.dumps(result)]})

        def merge_and_finalize(rows: Iterable) -> dict[int, R]:
            totals = {}
            for row in rows:
                totals[row["key"]] = totals.get(row["key"], 0) + pickle.loads(
                    row["summary"]
                )
            return {key: finalize(key, total) for key, total in totals.items()}

        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for group_id, block in _deserialize_blocks(batches, target_of):
                for key in key_groups[group_id]:
                    if key not in totals:
                        totals[key] = np.zeros(shapes[key], dtype)
                    add(block, key, totals[key])
            return serialize(totals)

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return serialize(
                merge_and_finalize(
                    row for batch in batches for row in batch.to_pylist()
                )
            )

        partials = self.blocks.mapInArrow(aggregate_blocks, SERIALIZED_SUMMARY_SCHEMA)
        n_bytes = sum(map(math.prod, shapes.values())) * np.dtype(dtype).itemsize
        if n_bytes * self.n_slices <= _MOST_BYTES_TO_COLLECT:
            return merge_and_finalize(partials.collect())
        shuffled = partials.repartition(
            min(len(shapes), self.n_slices * self.n_teams), "key"
        )
        results = shuffled.mapInArrow(
            merge_partials, SERIALIZED_SUMMARY_SCHEMA
        ).collect()
        return {key: pickle.loads(result) for key, result in results}


@contextmanager
def binned(
    df: DataFrame,
    values: Column,
    target: str,
    n_bins: int,
    seed: int,
    n_trees: int = 1,
    key: str | None = None,
    n_rows: int | None = None,
    layout: Callable[[DataFrame], DataFrame] | None = None,
    n_folds: int = 0,
) -> Iterator[BinnedRows]:
    """Bin and cache all rows for training ``n_trees`` trees at a time.

    Args:
        df: Training data with no missing values.
        values: The features, as an array of doubles.
        target: The column to predict.
        n_bins: Maximum number of bins per feature.
        seed: Random seed for the sample used to compute bin edges.
        n_trees: Number of trees trained in each scan.
        key: Unique key column. If given, bin edges don't depend on partitioning or row order.
        n_rows: Row count, if known, to avoid counting ``df``.
        layout: Arranges the binned rows by key and target before they are split into blocks.
        n_folds: Number of cross-validation folds, if ``df`` has a ``fold`` column.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if not n_rows:
        raise UnfitData("a tree needs at least one training row")
    columns = [values.alias("values"), *([column(FOLD)] if n_folds else [])]
    size = max(n_bins**2, _BINNING_SAMPLE_SIZE) * (
        n_folds / (n_folds - 1) if n_folds else 1
    )
    cuts, fold_cut_indices = _cuts(
        _sample(df, columns, n_rows, size, seed, key), n_bins, n_folds
    )
    n_slices, n_groups = _tasks(
        n_rows, n_trees, df.sparkSession.sparkContext.defaultParallelism
    )
    bin_type = np.min_scalar_type(max(map(len, cuts)))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, rows in enumerate(iter_row_blocks(batches)):
            if pa.types.is_list(rows["values"].type):
                bins = assign_bins(_require_no_missing(_as_matrix(rows)), cuts)
            else:
                bins = _from_bytes(rows["values"], len(cuts), bin_type)
            targets = _require_no_missing(rows["target"].to_numpy())
            folds = (
                rows[FOLD].to_numpy().astype(np.min_scalar_type(n_folds))
                if n_folds
                else None
            )
            block = pickle.dumps(((partition_id, index), bins, targets, folds))
            yield pa.record_batch(
                {"slice": [(partition_id + index) % n_slices], "block": [block]}
            )

    if layout:
        passthrough_cols = [
            target,
            *([] if key is None else [key]),
            *([FOLD] if n_folds else []),
        ]
        df = layout(_with_bins(df, values, cuts, passthrough_cols))
        columns[0] = column(_BINS_COLUMN).alias("values")
    rows = df.select(*columns, expr(sql.as_double(target)).alias("target"))
    blocks = (
        rows.mapInArrow(to_blocks, "slice bigint, block binary")
        .withColumn("team", expr(f"explode(sequence(0L, {n_groups - 1}L))"))
        .repartitionById(n_slices * n_groups, expr(f"int(slice * {n_groups} + team)"))
    )
    with cached(blocks.select("team", "block")) as cached_df:
        yield BinnedRows(cached_df, cuts, fold_cut_indices, n_rows, n_slices, n_groups)


def assign_bins(
    features: Sequence[np.ndarray], cuts: Sequence[np.ndarray]
) -> np.ndarray:
    """Map each feature value to its bin index: the number of that feature's cuts below it."""
    bins = np.zeros(
        (len(features), len(features[0])), np.min_scalar_type(max(map(len, cuts)))
    )
    for feature_bins, edges, feature in zip(bins, cuts, features, strict=True):
        if len(edges) > _MAX_LINEAR_SEARCH_CUTS:
            feature_bins[:] = np.searchsorted(edges, feature)
            continue
        values = np.ascontiguousarray(feature)
        for edge in edges:
            feature_bins += (values > edge).view(np.uint8)
    return bins


def _with_bins(
    df: DataFrame,
    values: Column,
    cuts: Sequence[np.ndarray],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_cols`` plus packed bins, far cheaper to shuffle than the raw values."""

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = _as_matrix(pa.table({"values": batch[_BINS_COLUMN]}))
            packed = _to_bytes(assign_bins(_require_no_missing(features), cuts))
            yield pa.record_batch([*batch.columns[:-1], packed], batch.schema.names)

    columns = [column(name) for name in dict.fromkeys(passthrough_cols)]
    schema = df.select(*columns, lit(None).cast("binary").alias(_BINS_COLUMN)).schema
    return df.select(*columns, values.alias(_BINS_COLUMN)).mapInArrow(
        to_bins, schema.toNullable()
    )


def _to_bytes(bins: np.ndarray) -> pa.Array:
    row_major = np.ascontiguousarray(bins.T)
    buffers = [None, pa.py_buffer(row_major)]
    fixed_width = pa.Array.from_buffers(
        pa.binary(row_major[0].nbytes), len(row_major), buffers
    )
    return fixed_width.cast(pa.binary())


def _from_bytes(packed: pa.ChunkedArray, width: int, bin_type: np.dtype) -> np.ndarray:
    fixed_width = pa.concat_arrays(packed.chunks).cast(
        pa.binary(width * bin_type.itemsize)
    )
    row_major = np.frombuffer(
        fixed_width.buffers()[1], bin_type, len(fixed_width) * width
    )
    return row_major.reshape(-1, width).T.copy()


def _require_no_missing(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise UnfitData("a tree cannot learn from rows with gaps")
    return values


def _tasks(n_rows: int, n_trees: int, n_cores: int) -> tuple[int, int]:
    """Choose the numbers of data slices and tree groups so tasks fill the cores in full waves."""
    for n_groups in range(min(n_trees, n_cores), 1, -1):
        if n_cores % n_groups == 0 and n_rows * n_groups <= n_cores * _ROWS_PER_SLICE:
            return min(n_cores // n_groups, math.ceil(n_rows / _BLOCK_ROWS)), n_groups
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_SLICE))
    return min(n_cores * n_waves, math.ceil(n_rows / _BLOCK_ROWS)), 1


def _sample(
    df: DataFrame,
    columns: Sequence[Column],
    n_rows: int,
    size: float,
    seed: int,
    key: str | None,
) -> pa.Table:
    """Sample about ``size`` rows by key hash, or randomly if keys are absent or often repeated."""
    if size >= n_rows:
        return df.select(*columns).toArrow()
    if key is not None:
        is_sampled = (
            pmod(xxhash64(column(key), lit(seed)), 2**53) < size / n_rows * 2**53
        )
        rows = (
            df.filter(is_sampled).select(*columns).limit(math.ceil(2 * size)).toArrow()
        )
        if 0.8 * size < len(rows) < 1.2 * size:
            return rows
    return df.sample(size / n_rows, seed).select(*columns).toArrow()


def _cuts(
    sample: pa.Table, n_bins: int, n_folds: int
) -> tuple[list[np.ndarray], list[list[np.ndarray]]]:
    features = _as_matrix(sample)
    if not len(features):
        raise UnfitData("a tree needs at least one feature")
    if not n_folds:
        return [_cut_points(feature, n_bins) for feature in features], []
    cuts_by_fold = [
        [
            _cut_points(feature, n_bins)
            for feature in features[:, sample[FOLD].to_numpy() != fold]
        ]
        for fold in range(n_folds)
    ]
    cuts = [
        np.unique(np.concatenate(feature_cuts)) for feature_cuts in zip(*cuts_by_fold)
    ]
    return cuts, [
        list(map(np.searchsorted, cuts, fold_cuts)) for fold_cuts in cuts_by_fold
    ]


def _cut_points(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints of adjacent values that give roughly equal-frequency bins, as in MLlib."""
    values, counts = np.unique(sample, return_counts=True)
    upper_indices = np.arange(1, len(values))
    if len(values) > n_bins:
        steps = np.arange(1, n_bins)
        midranks = counts.cumsum() - counts / 2
        nearest = np.searchsorted(midranks, steps * len(sample) / n_bins, side="right")
        upper_indices = np.maximum.accumulate(np.maximum(nearest - steps, 0)) + steps
        upper_indices = upper_indices[upper_indices < len(values)]
    return values[upper_indices - 1] / 2 + values[upper_indices] / 2


def _as_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), -1).T


def iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``_BLOCK_ROWS`` rows. The last one may be smaller."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= _BLOCK_ROWS:
            yield rows[:_BLOCK_ROWS]
            rows = rows[_BLOCK_ROWS:]
        buffered = rows.to_batches() if len(rows) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], target_of: Callable[[Block], np.ndarray] | None
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for group_id, serialized in zip(batch["team"], batch["block"]):
            block = Block(*pickle.loads(serialized.as_buffer()))
            if target_of:
                block.target = target_of(block)
            yield group_id.as_py(), block

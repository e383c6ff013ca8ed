"""Global row numbers, running totals and head/tail selection.

An unpartitioned window runs in one task, and partitioning by class sends a whole class to one task.
Instead, rows are range-partitioned into slices. Each task computes results within its own slice,
then adds the totals of the preceding slices as an offset.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tabwright.functions import sql
from tabwright.functions.frames import column
from tabwright.session import checkpoint_to_parquet, get_parallelism

MIN_ROWS_PER_SLICE = 100
MOST_ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
_MIN_SAMPLES = 2_000

_COPIES_PER_RUN = 50_000

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


class RangeSlices:
    """Range-partitions a table into ``n_slices`` of similar size by ``group_by``, then ``order_by``.

    ``rows`` is the input with a ``_slice`` column added. Sort keys are ascending and must be unique
    within a group. Boundaries are sampled, which only affects how balanced the slices are. They are
    inlined in the query plan, so slice assignment is deterministic across task retries.
    """

    def __init__(
        self, df: DataFrame, order_by: Sequence[Column], group_by: Sequence[str] = ()
    ) -> None:
        self._order_by = order_by
        self._group_by = group_by
        keys = [*map(column, group_by), *order_by]
        rows = df.withColumn(
            "_key", struct(*(key.alias(f"k{i}") for i, key in enumerate(keys)))
        )
        boundaries = _sample_range_boundaries(rows.select("_key"))
        self.n_slices = len(boundaries) + 1

        # Binary search for the number of boundaries below the key, with one projection per step.
        key_type = rows.schema["_key"].dataType
        boundary_array = from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(key_type)
        )
        rows = rows.withColumn("_slice", lit(0))
        slice_id = col("_slice")
        for step in (
            2**power for power in reversed(range(len(boundaries).bit_length()))
        ):
            exceeds_boundary = get(boundary_array, slice_id + (step - 1)) < col("_key")
            rows = rows.withColumn(
                "_slice", when(exceeds_boundary, slice_id + step).otherwise(slice_id)
            )
        self.rows = rows.drop("_key")

    def numbered(self, output: str) -> DataFrame:
        """Return the sorted rows with a zero-based global row number in ``output``."""
        sizes = (
            dict(self.rows.groupBy("_slice").count().collect())
            if self.n_slices > 1
            else {}
        )
        offsets = accumulate(
            (sizes.get(i, 0) for i in range(self.n_slices - 1)), initial=0
        )
        position = f"{sql.array(f'{offset}L' for offset in offsets)}[_slice] + {_ROW_INDEX_IN_PARTITION}"
        sorted_df = self._one_per_task().sortWithinPartitions(
            *map(column, self._group_by), *self._order_by
        )
        return sorted_df.withColumn(output, expr(position)).drop("_slice")

    def running_totals(self, weight: Column) -> DataFrame:
        """Sum ``weight`` per group over preceding rows (``_before``) and all rows (``_total``)."""
        group_cols = [column(name) for name in self._group_by]

        # Only groups that span a boundary need totals from other slices. A slice has two
        # boundaries, so this table has at most 2 * MAX_SLICES rows regardless of the group count.
        group_window = Window.partitionBy(*group_cols).orderBy("_slice")
        slice_offsets = (
            self.rows.groupBy("_slice", *group_cols)
            .agg(F.sum(weight).alias("_weight"))
            .withColumn("_offset", sum_preceding(col("_weight"), group_window))
            .withColumn(
                "_group_total", _sum_over_partition(col("_weight"), group_window)
            )
            .filter("_weight < _group_total")
            .drop("_weight")
        )

        slice_window = Window.partitionBy("_slice", *group_cols).orderBy(
            *self._order_by
        )
        local_totals = self._one_per_task().withColumns(
            {
                "_before": sum_preceding(weight, slice_window),
                "_total": _sum_over_partition(weight, slice_window),
            }
        )
        return (
            self.attach(broadcast(slice_offsets), to=local_totals)
            .withColumn("_before", expr("_before + coalesce(_offset, 0)"))
            .withColumn("_total", expr("coalesce(_group_total, _total)"))
            .drop("_offset", "_group_total")
        )

    def attach(self, stats: DataFrame, to: DataFrame) -> DataFrame:
        """Left-join ``stats`` on group and ``_slice``; the slice avoids skew from large groups."""
        key_aliases = {
            key: f"_key_{i}" for i, key in enumerate(["_slice", *self._group_by])
        }
        conditions = [
            column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        return to.join(stats.withColumnsRenamed(key_aliases), conditions, "left").drop(
            *key_aliases.values()
        )

    def _one_per_task(self) -> DataFrame:
        return self.rows.repartitionById(self.n_slices, "_slice")


def _sample_range_boundaries(keys: DataFrame) -> list[str]:
    """Return ascending boundary keys as JSON, for one slice per core or more on large tables."""
    n_rows = keys.count()
    target_parallelism = min(
        get_parallelism(keys.sparkSession), n_rows // MIN_ROWS_PER_SLICE
    )
    n_slices = min(
        MAX_SLICES, max(target_parallelism, math.ceil(n_rows / MOST_ROWS_PER_SLICE))
    )
    if n_slices < 2:
        return []
    n_samples = max(_MIN_SAMPLES, n_slices * _SAMPLES_PER_SLICE)
    sampled_df = keys.sample(min(1.0, n_samples / n_rows), seed=0)
    sorted_df = sampled_df.repartition(1).sortWithinPartitions("_key")
    sample = [key_json for (key_json,) in sorted_df.select(to_json("_key")).collect()]
    return [sample[len(sample) * i // n_slices] for i in range(1, n_slices) if sample]


def sum_preceding(weight: Column, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window, excluding the current row."""
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight).over(preceding_frame), lit(0))


def _sum_over_partition(weight: Column, window: WindowSpec) -> Column:
    unbounded_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(weight).over(unbounded_frame)


def with_row_key(df: DataFrame, output: str = "row_id") -> DataFrame:
    """Add a surrogate key that increases in the current row order, checkpointed to stay stable."""
    return checkpoint_to_parquet(df.withColumn(output, monotonically_increasing_id()))


def with_content_key(df: DataFrame, output: str = "row_id") -> DataFrame:
    """Add a key that hashes each row's values and its index among duplicate rows.

    Unlike ``with_row_key``, this is independent of file layout and partitioning. Duplicates are
    counted and then regenerated in bounded batches, so heavy duplication does not cause skew.
    """
    values = [column(name) for name in df.columns]
    counts = df.groupBy(values).agg(count("*").alias("_n"))
    batch_starts = expr(f"explode(sequence(0L, _n - 1, {_COPIES_PER_RUN}))")
    large_groups = counts.filter(f"_n > {_COPIES_PER_RUN}").withColumn(
        "_first", batch_starts
    )
    small_groups = counts.filter(f"_n <= {_COPIES_PER_RUN}").withColumn(
        "_first", lit(0)
    )
    copy_indices = expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_RUN}, _n) - 1))"
    )
    repartitioned_df = large_groups.repartition(
        get_parallelism(df.sparkSession), "_first", *values
    )
    exploded_df = small_groups.union(repartitioned_df).withColumn("_copy", copy_indices)
    key = xxhash64(*values, *(value.isNull() for value in values), "_copy")
    return exploded_df.select(*values, key.alias(output))


def with_position(
    df: DataFrame, by: str, key: str, output: str = "row_no"
) -> DataFrame:
    """Sort by ``by`` and number rows from 0, with nulls last and unique ``key`` as tiebreaker."""
    value = expr(sql.present(df.schema[by]))
    return RangeSlices(df, [value.isNull(), value, column(key)]).numbered(output)


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest unique keys, in ascending order."""
    return _take_first_n(df, key, column(key).asc(), n)


def tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the largest unique keys, in ascending order."""
    return _take_first_n(df, key, column(key).desc(), n)


def head_and_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, distinguished by a ``side`` column."""
    head_df = head(df, key, n).select(lit("head").alias("side"), "*")
    return head_df.unionByName(tail(df, key, n).select(lit("tail").alias("side"), "*"))


def _take_first_n(df: DataFrame, key: str, order: Column, n: int) -> DataFrame:
    """Collect the first ``n`` keys, then filter so the scan skips other columns in most files."""
    keys = [value for (value,) in df.select(column(key)).orderBy(order).take(n)]
    return df.filter(column(key).isin(keys)).orderBy(column(key)).limit(n)

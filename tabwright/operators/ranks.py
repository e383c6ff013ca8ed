"""Exact order statistics without sorting or shuffling the input rows.

Spark's ``percentile`` collects every distinct value in one task. This module instead builds a
histogram with a bounded number of buckets in one scan. Each later scan splits only the buckets that
contain a requested rank. Partial aggregation reduces even a heavily skewed value to one row per
task. Small integers resolve in the first scan, and a trillion distinct doubles in about four.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tabwright.functions import sql
from tabwright.functions.frames import create_small_table, stack

# Maximum number of fine-grained buckets per scan across all columns. A few thousand is typical.
BUCKET_BUDGET = 2**22

# Fine-grained buckets cover magnitudes from 2**-64 to 2**64. Outside that range, there is one
# bucket per power of two.
_FINE_OCTAVES = 64
_MAX_BITS = 10

# Each refinement scan divides this many sub-buckets among the buckets it splits.
_CELLS_PER_CUT = 32_768
_FEWEST_PIECES = 256

_COUNT_MIN_MAX_AGGS = ("count(*) AS n", "min(_value) AS low", "max(_value) AS high")
_MOMENT_AGGS = ("avg(_value) AS mean", "var_pop(_value) AS variance")


def range_bucket_expr(name: str, n_columns: int = 1) -> Column:
    """Build a bucket key that groups values by their most significant bits.

    The buckets are disjoint intervals and require no prior knowledge of the column's range.
    """
    buckets_per_octave = BUCKET_BUDGET // (4 * _FINE_OCTAVES * max(1, n_columns))
    n_bits = max(1, min(_MAX_BITS, buckets_per_octave.bit_length()))
    x = sql.as_double(name)
    min_abs = sql.number(2.0**-_FINE_OCTAVES)
    max_abs = sql.number(2.0**_FINE_OCTAVES)
    in_fine_range = f"abs({x}) <= {max_abs} AND (abs({x}) >= {min_abs} OR {x} = 0)"

    # Veltkamp splitting: the two subtractions cancel all but the leading bits of x.
    scaled = f"{x} * {sql.number(2 ** (53 - n_bits) + 1)}"
    fine = f"{scaled} - ({scaled} - {x})"
    coarse = f"sign({x}) * pow(2, floor(log2(abs({x}))))"

    # Hash aggregation places a double by its low bits, which are now zero, so rehash the key to
    # avoid collisions. This hash is one-to-one.
    return expr(f"xxhash64(IF({in_fine_range}, {fine}, {coarse}))").alias("_cell")


class _RangeBucket(NamedTuple):
    """A bucket of column values from ``low`` to ``high``, covering ranks ``first`` to ``last``."""

    column: str
    low: float
    high: float
    first: int
    last: int

    def distance(self, rank: int) -> int:
        """Return the distance from ``rank`` to the nearest rank with a known value."""
        return 0 if self.low == self.high else min(rank - self.first, self.last - rank)

    def nearest(self, rank: int) -> float:
        return self.low if rank - self.first <= self.last - rank else self.high


class RankedColumns:
    """Looks up values by rank, as if each numeric column were sorted with missing values removed.

    ``cells[name]`` holds a column's histogram buckets in ascending order, each with its count
    ``n`` and its bounds ``low`` and ``high``.

    Args:
        df: Input DataFrame, which must return the same rows on every scan.
        columns: The columns to rank.
        value_type: SQL type to cast values to. Use ``bigint`` to keep keys and hashes exact
            beyond the 53-bit precision of a double.
        moments: Also compute each bucket's ``mean`` and ``variance`` in the first scan.
        one_cell: Start with one bucket per column; cheapest if no interior ranks are needed.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        *,
        value_type: str = "double",
        moments: bool = False,
        one_cell: bool = False,
    ) -> None:
        self._df, self._value_type = df, value_type
        keys = [] if one_cell else [range_bucket_expr("_value", len(columns))]
        aggs = _COUNT_MIN_MAX_AGGS + _MOMENT_AGGS if moments else _COUNT_MIN_MAX_AGGS
        self.cells = (
            _aggregate_buckets(self._stack(columns), columns, keys, aggs)
            if columns
            else {}
        )

    def count(self, column: str) -> int:
        """Return the number of non-missing values in the column."""
        return int(self.cells[column]["n"].sum())

    def quantiles(
        self,
        probabilities: Sequence[float],
        rank_error: float = 0.0,
        among: range | None = None,
    ) -> dict[str, dict[float, float | None]]:
        """Compute each column's quantiles by linear interpolation at 0-based rank ``p * (n - 1)``.

        Positions are exact fractions, so 0.07 * 100 selects the eighth value without interpolation.
        ``among`` restricts the values to a range of ranks. With no values, every quantile is None.
        """
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")
        ranges = {
            name: range(self.count(name)) if among is None else among
            for name in self.cells
        }
        positions = {
            name: {
                p: span.start + Fraction(str(p)) * (len(span) - 1)
                for p in probabilities
            }
            for name, span in ranges.items()
            if span
        }
        ranks = {
            name: {
                fn(pos)
                for pos in col_positions.values()
                for fn in (math.floor, math.ceil)
            }
            for name, col_positions in positions.items()
        }
        values = self.values_at(ranks, rank_error)
        result = {name: dict.fromkeys(probabilities) for name in self.cells}
        for name, col_positions in positions.items():
            for p, pos in col_positions.items():
                lower = values[name, math.floor(pos)]
                upper = values[name, math.ceil(pos)]
                result[name][p] = lower + (upper - lower) * float(pos % 1)
        return result

    def values_at(
        self, ranks: Mapping[str, Iterable[int]], rank_error: float = 0.0
    ) -> dict[tuple[str, int], float]:
        """Return the value at each requested 0-based rank, keyed by column and rank.

        A nonzero ``rank_error`` saves scans by accepting a value whose rank is off by at most that
        fraction of the column's value count.
        """
        targets = [(name, rank) for name in ranks for rank in ranks[name]]
        tolerance = {name: int(rank_error * (self.count(name) - 1)) for name in ranks}
        while True:
            buckets = {
                (name, rank): self._cell_at(name, rank) for name, rank in targets
            }
            buckets_to_split = {
                b
                for (name, rank), b in buckets.items()
                if b.distance(rank) > tolerance[name]
            }
            if not buckets_to_split:
                return {
                    (name, rank): b.nearest(rank) for (name, rank), b in buckets.items()
                }
            self._cut(buckets_to_split)

    def ranks_between(self, column: str, low: float, high: float) -> range:
        """Return the range of ranks whose values are between ``low`` and ``high``, inclusive."""
        while True:
            buckets = self.cells[column]
            start = int(buckets["n"][buckets["high"] < low].sum())
            stop = int(buckets["n"][buckets["low"] <= high].sum())
            boundary_buckets = {
                self._cell_at(column, r) for r in (start, stop - 1) if start < stop
            }
            buckets_to_split = {
                b for b in boundary_buckets if b.low < low or b.high > high
            }
            if not buckets_to_split:
                return range(start, stop)
            self._cut(buckets_to_split)

    def _cell_at(self, name: str, rank: int) -> _RangeBucket:
        counts, low, high = (
            self.cells[name][field].to_numpy() for field in ("n", "low", "high")
        )
        cum_counts = counts.cumsum()
        index = cum_counts.searchsorted(rank, side="right")
        first_rank = int(cum_counts[index] - counts[index])
        last_rank = int(cum_counts[index] - 1)
        return _RangeBucket(
            name, low[index].item(), high[index].item(), first_rank, last_rank
        )

    def _cut(self, buckets: set[_RangeBucket]) -> None:
        """Split buckets into equal-width sub-buckets, scanning only the affected columns."""
        columns = sorted({bucket.column for bucket in buckets})
        bounds_df = create_small_table(
            self._df.sparkSession,
            [
                (columns.index(bucket.column), bucket.low, bucket.high)
                for bucket in buckets
            ],
            f"_index int, _low {self._value_type}, _high {self._value_type}",
        )
        in_range_df = (
            self._stack(columns)
            .join(broadcast(bounds_df), "_index")
            .where("_value >= _low AND _value <= _high")
        )
        n_sub_buckets = max(_FEWEST_PIECES, _CELLS_PER_CUT // len(buckets))
        sub_bucket_id = expr(
            f"floor((_value - _low) / (_high - _low) * {n_sub_buckets})"
        )
        for name, sub_buckets in _aggregate_buckets(
            in_range_df, columns, [col("_low"), sub_bucket_id], _COUNT_MIN_MAX_AGGS
        ).items():
            previous = self.cells[name]
            unsplit = previous[
                ~previous["low"].isin([b.low for b in buckets if b.column == name])
            ]
            refined = pd.concat([unsplit, sub_buckets], join="inner")
            if refined["n"].sum() != previous["n"].sum():
                raise RuntimeError(
                    f"the values of {name} changed between scans; store them first"
                )
            self.cells[name] = refined.sort_values("low", ignore_index=True)

    def _stack(self, columns: Sequence[str]) -> DataFrame:
        cast_exprs = (
            f"CAST({sql.quote(name)} AS {self._value_type})" for name in columns
        )
        return stack(self._df, cast_exprs).where(sql.is_finite("_value"))


def _aggregate_buckets(
    values: DataFrame,
    columns: Sequence[str],
    keys: Sequence[Column],
    aggs: Sequence[str],
) -> dict[str, pd.DataFrame]:
    agg_df = values.groupBy(*keys, "_index").agg(*map(expr, aggs))
    buckets = (
        agg_df.select(agg_df.columns[len(keys) :])
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )
    return {
        name: buckets[buckets["_index"] == index] for index, name in enumerate(columns)
    }

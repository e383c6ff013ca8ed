"""Column-level moments and quantiles, and per-group quantiles."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from tabwright.functions import sql
from tabwright.functions.frames import column
from tabwright.operators.ordering import RangeSlices
from tabwright.operators.ranks import RankedColumns
from tabwright.session import checkpoint_to_parquet

# Rank error tolerance that needs only one or two scans, regardless of row count.
APPROX_RANK_ERROR = 0.001

Quantiles = dict[float, float | None]


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics for a numeric column. Min, max, moments and quantiles are None if it is empty.

    ``n_distinct`` is set only if each distinct value landed in its own bucket, as small integers
    do. ``fewest_distinct`` is always a lower bound on the distinct count.
    """

    n: int
    n_distinct: int | None
    quantiles: Quantiles
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    population_std: float | None = None
    fewest_distinct: int = 0

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation, with divisor ``n - 1``."""
        if self.population_std is None or self.n < 2:
            return None
        return self.population_std * math.sqrt(self.n / (self.n - 1))


ColumnSummaries = Mapping[str, ColumnSummary]


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute quantiles for multiple columns in shared scans; 0 and 1 give the min and max.

    Results are exact unless ``rank_error`` is nonzero, and None for a column with no values.
    """
    return RankedColumns(df, columns).quantiles(probabilities, rank_error)


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (),
    rank_error: float = 0.0,
    quantiles_of: Sequence[str] | None = None,
) -> dict[str, ColumnSummary]:
    """Compute count, min, max, moments and quantiles for multiple columns in shared scans.

    Quantiles may need extra scans; ``quantiles_of`` restricts them to a subset of the columns.
    """
    ranked = RankedColumns(df, columns, moments=True, one_cell=not probabilities)
    first_scan = dict(ranked.cells)
    ranked.cells = {name: first_scan[name] for name in quantiles_of or columns}
    quantiles = ranked.quantiles(probabilities, rank_error)
    return {
        name: _merge_bucket_moments(first_scan[name], quantiles.get(name, {}))
        for name in columns
    }


def _merge_bucket_moments(buckets: pd.DataFrame, quantiles: Quantiles) -> ColumnSummary:
    """Merge per-bucket moments. A constant column gets an exact mean and zero variance."""
    if buckets.empty:
        return ColumnSummary(0, 0, quantiles)
    n, means, variances = (
        buckets[field].to_numpy() for field in ("n", "mean", "variance")
    )
    low = float(buckets["low"].iat[0])
    high = float(buckets["high"].iat[-1])
    mean = float(np.clip(np.average(means, weights=n), low, high))
    variance = (
        np.average(variances + (means - mean) ** 2, weights=n) if low < high else 0.0
    )
    n_distinct = len(buckets) if buckets["low"].equals(buckets["high"]) else None
    std = math.sqrt(variance)
    return ColumnSummary(
        int(n.sum()), n_distinct, quantiles, low, high, mean, std, len(buckets)
    )


def count_values_with_group_quantiles(
    df: DataFrame, group_by: Sequence[str], name: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's distinct values with their count ``n`` and the group's exact quantiles.

    ``quantiles`` maps output column names to probabilities. Missing values produce a row with a
    null value and ``n`` = 0, so no group is dropped. Handles any number and size of groups: large
    groups are split across tasks, both for ranking and for joining the quantiles back.
    """
    group_cols = [column(group) for group in group_by]
    counts_df = df.groupBy(*group_cols, expr(sql.finite(name)).alias(name)).agg(
        expr(f"count_if({sql.is_finite(name)}) AS n")
    )
    slices = RangeSlices(checkpoint_to_parquet(counts_df), [column(name)], group_by)

    def build_value_at_rank_sql(rank: str) -> str:
        return f"max(IF({rank} >= _before AND {rank} < _before + n, {sql.quote(name)}, NULL))"

    def build_quantile_sql(probability: float) -> str:
        numer, denom = (
            Fraction(str(probability)).limit_denominator(10**6).as_integer_ratio()
        )
        scaled_rank = f"(_total - 1) * {numer}"
        lower = build_value_at_rank_sql(f"{scaled_rank} DIV {denom}")
        upper = build_value_at_rank_sql(f"({scaled_rank} + {denom - 1}) DIV {denom}")
        return (
            f"{lower} + ({upper} - {lower}) * (max({scaled_rank}) % {denom} / {denom})"
        )

    ranked_df = slices.running_totals(weight=col("n"))
    group_quantiles_df = ranked_df.groupBy(*group_cols).agg(
        sequence(F.min("_slice"), F.max("_slice")).alias("_slice"),
        *(
            expr(build_quantile_sql(p)).alias(output_col)
            for output_col, p in quantiles.items()
        ),
    )
    slice_quantiles_df = group_quantiles_df.withColumn("_slice", explode("_slice"))
    return slices.attach(slice_quantiles_df, to=slices.rows).drop("_slice")

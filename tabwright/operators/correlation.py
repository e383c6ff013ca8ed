"""Pearson correlation over pairwise-complete rows, where both columns have a value.

A correlation is null if there are fewer than two such rows or either column is constant on them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tabwright.functions import sql
from tabwright.functions.blocks import column_means, reduce_blocks
from tabwright.functions.frames import (
    create_small_table,
    stack_numbers,
    text_at,
    pad_stacked_indices,
)
from tabwright.operators.steps import Step

# Absolute correlation thresholds for a strong predictor and a redundant column, respectively.
HIGH_CORRELATION_THRESHOLD = 0.60
REDUNDANCY_THRESHOLD = 0.90

# If centring shrinks a sum of squares below this fraction, cancellation has made it unreliable.
_CANCELLATION_TOLERANCE = 1e-4


def correlate_with_target(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    threshold: float = HIGH_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return each feature's ``correlation`` with the target, plus ``n_pairs`` and ``is_high``."""
    columns = [name for name in columns if name != target]
    with_target = df.withColumn("_target", expr(sql.finite(target)))
    pairs = stack_numbers(with_target, columns, keep=["_target"]).dropna()
    correlation_sql = (
        f"IF({sql.varies('_value')} AND {sql.varies('_target')}, "
        "try_divide(covar_pop(_value, _target), stddev_pop(_value) * stddev_pop(_target)), NULL)"
    )
    return (
        pad_stacked_indices(pairs, len(columns))
        .groupBy("_index")
        .agg(
            count("_value").alias("n_pairs"), expr(correlation_sql).alias("correlation")
        )
        .withColumn("correlation", expr(sql.clip("correlation", -1, 1)))
        .select(
            text_at(columns).alias("column_name"),
            "n_pairs",
            "correlation",
            coalesce(F.abs("correlation") > threshold, lit(False)).alias("is_high"),
        )
    )


class PairwiseMoments(NamedTuple):
    """Square matrices whose entry ``[i, j]`` covers the rows where columns i and j have values.

    ``mean`` and ``squares`` are column i's mean and sum of squared deviations on those rows;
    ``products`` is the sum of cross-products of the two columns' deviations.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_table(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the moments of all column pairs in a single scan."""
        totals = reduce_blocks(
            df, columns, cls, lambda block: [(0, cls.of_block(block))]
        )
        return totals.get(0) or cls(*np.zeros((4, len(columns), len(columns))))

    @classmethod
    def of_block(cls, block: np.ndarray) -> Self:
        is_finite = np.isfinite(block)
        filled = np.where(is_finite, block, 0.0)
        shift = filled[is_finite.argmax(axis=0), np.arange(block.shape[1])]
        mask = is_finite.astype(float)
        shifted = (filled - shift) * mask

        n = mask.T @ mask
        sums = shifted.T @ mask
        uncentred_squares = (shifted**2).T @ mask
        shifted_mean = sums / np.maximum(n, 1)
        mean = shift[:, None] + shifted_mean
        squares = uncentred_squares - sums * shifted_mean
        products = shifted.T @ shifted - sums * shifted_mean.T

        # Recompute pairs that lost precision. A column can be constant, or far from its shift
        # value, on just the rows of one pair.
        is_unstable = squares < _CANCELLATION_TOLERANCE * uncentred_squares
        for i, j in np.argwhere(np.triu(is_unstable | is_unstable.T)):
            pair = block[:, [i, j]][is_finite[:, i] & is_finite[:, j]]
            mean[i, j], mean[j, i] = pair_means = column_means(pair)
            gram = (pair - pair_means).T @ (pair - pair_means)
            squares[i, j], products[i, j], products[j, i], squares[j, i] = gram.flat
        return cls(n, mean, squares, products)

    def merge(self, other: Self) -> Self:
        n = self.n + other.n
        weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return self._make(
            [
                n,
                np.where(self.n > 0, self.mean + delta * weight, other.mean),
                self.squares + other.squares + self.n * weight * delta * delta,
                self.products + other.products + self.n * weight * delta * delta.T,
            ]
        )

    def correlations(self) -> np.ma.MaskedArray:
        """Return the symmetric correlation matrix, with undefined entries masked."""
        norms = np.sqrt(self.squares)
        with np.errstate(divide="ignore", invalid="ignore"):
            matrix = (self.products + self.products.T) / (2 * norms * norms.T)
            np.fill_diagonal(matrix, norms.diagonal() / norms.diagonal())
        return np.ma.masked_invalid(matrix).clip(-1, 1)


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix as one row per ordered pair of columns, with ``n_pairs``."""
    moments = PairwiseMoments.of_table(df, columns)
    matrix = moments.correlations().tolist()
    rows = [
        (a, b, int(moments.n[i, j]), matrix[i][j])
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    schema = "column_a string, column_b string, n_pairs bigint, correlation double"
    return create_small_table(df.sparkSession, rows, schema)


@dataclass
class CorrelatedColumnDropper(Step):
    """Drops columns highly correlated with an earlier column, even if that one is also dropped.

    ``partners`` maps a dropped column to those earlier columns and their absolute correlations.
    """

    partners: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        threshold: float = REDUNDANCY_THRESHOLD,
    ) -> Self:
        if len(columns) < 2:
            return cls({})
        abs_corr = (
            abs(PairwiseMoments.of_table(df, columns).correlations())
            .filled(0.0)
            .tolist()
        )
        partners = {
            name: {
                other: r for other, r in zip(columns[:i], abs_corr[i]) if r > threshold
            }
            for i, name in enumerate(columns)
        }
        return cls(
            {name: correlated for name, correlated in partners.items() if correlated}
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.partners)


def build_redundancy_report(
    df: DataFrame, columns: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return each redundant column with its ``n_partners`` and maximum absolute correlation."""
    partners = CorrelatedColumnDropper.fit(df, columns, threshold).partners
    return create_small_table(
        df.sparkSession,
        [
            (name, len(correlated), max(correlated.values()))
            for name, correlated in partners.items()
        ],
        "column_name string, n_partners int, max_abs_correlation double",
    )

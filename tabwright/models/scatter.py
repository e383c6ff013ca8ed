"""Sufficient statistics for least squares, and a solver that uses them.

Each task reduces its rows to small triangular factors, which are then merged (tall-skinny QR).
Merging loses values far smaller than the largest row to rounding, so rows are grouped into layers
by magnitude. Layers are combined only in the final solve, which uses arbitrary precision.
"""

import decimal
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from tabwright.errors import UnfitData
from tabwright.functions.blocks import column_means, reduce_blocks
from tabwright.models.splits import FOLD

# With unit-norm features, singular values below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11

# Within a layer, the rows' largest absolute values differ in magnitude by at most this many bits.
_LAYER_BITS = 16
_N_LAYERS = 1024 // _LAYER_BITS + 1

_GUARD_DIGITS = 60

_as_decimals = np.frompyfunc(decimal.Decimal, 1, 1)


class Layer(NamedTuple):
    """Row count, column means and R factor. ``root.T @ root`` is the centered scatter matrix."""

    n: float
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def of_block(cls, rows: np.ndarray) -> Self:
        mean = column_means(rows)
        return cls(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: Self) -> Self:
        n = self.n + other.n
        delta = other.mean - self.mean
        stacked = np.vstack(
            [self.root, other.root, delta * math.sqrt(self.n * other.n / n)]
        )
        return self._make(
            [n, self.mean + delta * (other.n / n), np.linalg.qr(stacked, mode="r")]
        )


@dataclass(frozen=True)
class Scatter:
    """Scatter statistics of the features and target (last column), with one layer per magnitude."""

    layers: dict[int, Layer]

    @classmethod
    def of_table(cls, df: DataFrame, columns: Sequence[str]) -> Self | None:
        """Compute statistics over rows whose values are all finite; None if there are none."""
        return cls._scan(df, columns, by_fold=False).get(0)

    @classmethod
    def of_folds(
        cls, df: DataFrame, columns: Sequence[str], n_folds: int
    ) -> list[Self]:
        """Compute the statistics of each fold."""
        fold_stats = cls._scan(df, columns, by_fold=True)
        if len(fold_stats) < n_folds:
            raise UnfitData(f"too few rows for {n_folds} folds")
        return [fold_stats[fold] for fold in range(n_folds)]

    @classmethod
    def _scan(
        cls, df: DataFrame, columns: Sequence[str], by_fold: bool
    ) -> dict[int, Self]:
        n_cols = len(columns)

        def summarize(block: np.ndarray) -> Iterable[tuple[int, Layer]]:
            rows = block[np.isfinite(block).all(axis=1)]
            keys = (
                np.frexp(abs(rows[:, : n_cols - 1]).max(axis=1, initial=1))[1]
                // _LAYER_BITS
            )
            keys = keys + _N_LAYERS * rows[:, -1] if by_fold else keys
            for key in np.unique(keys):
                yield int(key), Layer.of_block(rows[keys == key, :n_cols])

        input_cols = [*columns, FOLD] if by_fold else columns
        folds = defaultdict(dict)
        for key, layer in reduce_blocks(df, input_cols, Layer, summarize).items():
            folds[key // _N_LAYERS][key % _N_LAYERS] = layer
        return {fold: cls(layers) for fold, layers in folds.items()}

    def merge(self, other: Self) -> Self:
        """Combine the statistics of two sets of rows."""
        common_keys = self.layers.keys() & other.layers.keys()
        merged = {key: self.layers[key].merge(other.layers[key]) for key in common_keys}
        return type(self)(self.layers | other.layers | merged)

    def pooled(self) -> Layer:
        """Merge all layers into one, which is precise enough for counts, means and deviations."""
        return reduce(
            Layer.merge, (self.layers[magnitude] for magnitude in sorted(self.layers))
        )

    def divided(self, scales: np.ndarray) -> Self:
        """Return the statistics with each column divided by its scale."""
        scaled = (
            Layer(n, mean / scales, root / scales)
            for n, mean, root in self.layers.values()
        )
        return type(self)(dict(zip(self.layers, scaled)))

    def solve(self, penalty: float = 0.0) -> tuple[np.ndarray, float]:
        """Return the least-squares coefficients and intercept, with an optional L2 ``penalty``.

        For rank-deficient features this is the minimum-norm solution: the coefficients have no
        component in the null space.
        """
        pooled = self.pooled()
        if not np.isfinite(np.linalg.norm(pooled.root, axis=0)).all():
            raise UnfitData("the values are too large for their squares to be summed")
        varies = pooled.root[:, :-1].any(axis=0)
        null_basis = (
            np.empty((0, varies.sum())) if penalty else self._free_directions(varies)
        )
        column_mask = np.append(varies, True)

        precision = _GUARD_DIGITS + math.ceil(
            2 * math.log10(2) * _LAYER_BITS * max(self.layers)
        )
        with decimal.localcontext(prec=precision):
            mean, scatter = self._exact_moments(column_mask)
            gram = scatter[:-1, :-1] + _as_decimals(penalty * np.eye(varies.sum()))
            constraints = _as_decimals(null_basis)
            zeros = _as_decimals(np.zeros((len(null_basis), len(null_basis) + 1)))
            system = np.block(
                [[gram, constraints.T, scatter[:-1, -1:]], [constraints, zeros]]
            )
            solution = _solve_by_elimination(system)[: varies.sum()]
            intercept = mean[-1] - sum(mean[:-1] * solution)
        coefficients = np.zeros(len(varies))
        coefficients[varies] = solution
        return coefficients, float(intercept)

    def r2(self, coefficients: np.ndarray, intercept: float) -> float | None:
        """Return the R2 of a linear fit on these rows, or None if the target is constant."""
        weights = np.append(coefficients, -1.0)
        ss_residual = sum(
            np.sum((root @ weights) ** 2) + n * (mean @ weights + intercept) ** 2
            for n, mean, root in self.layers.values()
        )
        ss_total = np.sum(self.pooled().root[:, -1] ** 2)
        return float(1 - ss_residual / ss_total) if ss_total else None

    def _free_directions(self, varies: np.ndarray) -> np.ndarray:
        """Return a basis for the null space of the centered features, one vector per row.

        A single extreme row can make two features appear collinear. They are treated as collinear
        only if they remain so after every layer is downweighted to the smallest layer's magnitude.
        """
        reweighted = []
        for magnitude, (n, mean, root) in sorted(self.layers.items()):
            weight = 2.0 ** (_LAYER_BITS * (min(self.layers) - magnitude))
            reweighted.append(Layer(n * weight**2, mean, root * weight))
        candidates = self.pooled(), reduce(Layer.merge, reweighted)
        return min(
            (_null_space(layer.root[:, :-1][:, varies]) for layer in candidates),
            key=len,
        )

    def _exact_moments(self, column_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and scatter matrix of the selected columns, as decimals."""
        layers = [
            Layer(
                n, _as_decimals(mean[column_mask]), _as_decimals(root[:, column_mask])
            )
            for n, mean, root in self.layers.values()
        ]
        grand_mean = sum(n * mean for n, mean, _ in layers) / sum(
            n for n, _, _ in layers
        )
        within = sum(root.T @ root for _, _, root in layers)
        between = sum(
            n * np.outer(mean - grand_mean, mean - grand_mean) for n, mean, _ in layers
        )
        return grand_mean, within + between


def _null_space(features: np.ndarray) -> np.ndarray:
    """Return a basis for the null space.

    Rank is determined on normalized features, as counts and their products differ widely in scale.
    """
    norms = np.linalg.norm(features, axis=0)
    norms[norms == 0] = 1.0
    _, singular_values, vt = np.linalg.svd(features / norms)
    rank = np.count_nonzero(
        singular_values > _RANK_TOLERANCE * singular_values.max(initial=0)
    )
    return vt[rank:] / norms


def _solve_by_elimination(system: np.ndarray) -> np.ndarray:
    """Solve an augmented matrix of any numeric type by Gauss-Jordan elimination."""
    for step in range(len(system)):
        pivot = step + abs(system[step:, step]).argmax()
        system[[step, pivot]] = system[[pivot, step]]
        row = system[step, step:] / system[step, step]
        system[:, step:] -= np.outer(system[:, step], row)
        system[step, step:] = row
    return system[:, -1]

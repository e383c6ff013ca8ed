"""Least-squares regression in a single scan.

Unlike MLlib's normal equation solver, this keeps full precision and gives the minimum-norm solution
for collinear features. Per-fold scatter statistics suffice to fit every fold with any penalty.
"""

import math
from abc import abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.functions.frames import create_small_table, with_expressions
from tabwright.models.scatter import Scatter
from tabwright.models.splits import FOLD
from tabwright.operators.steps import Step


def _merge_training_folds(folds: Sequence[Scatter], held_out_fold: int) -> Scatter:
    return reduce(
        Scatter.merge, (fold for i, fold in enumerate(folds) if i != held_out_fold)
    )


@dataclass
class WeightedSum(Step):
    """Base class for linear and logistic models, with per-feature coefficients and an intercept."""

    coefficients: dict[str, float]
    intercept: float | None
    n_rows: int

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a row per feature plus the intercept, or no rows if there was no training data."""
        terms = (
            [*self.coefficients.items(), ("intercept", self.intercept)]
            if self.n_rows
            else []
        )
        rows = [(term, coefficient, self.n_rows) for term, coefficient in terms]
        return create_small_table(
            spark, rows, "term string, coefficient double, n_rows bigint"
        )

    @staticmethod
    def transform_by_fold(df: DataFrame, models: Sequence["WeightedSum"]) -> DataFrame:
        """Score each row with the model for its fold. ``models`` is indexed by fold."""

        def by_fold(values: Iterable[float]) -> str:
            return f"{sql.array(map(sql.number, values))}[{FOLD}]"

        features = models[0].coefficients
        slopes = {
            name: by_fold(model.coefficients[name] for model in models)
            for name in features
        }
        return models[0]._apply(
            df, slopes, by_fold(model.intercept for model in models)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        slopes = {name: sql.number(slope) for name, slope in self.coefficients.items()}
        return self._apply(df, slopes, sql.number(self.intercept))

    def _apply(
        self, df: DataFrame, slopes: Mapping[str, str], intercept: str
    ) -> DataFrame:
        terms = [
            intercept,
            *(f"{slope} * {sql.as_double(name)}" for name, slope in slopes.items()),
        ]
        summed_df = with_expressions(df, {"_sum": " + ".join(terms)})
        return with_expressions(summed_df, self._outputs(sql.finite("_sum"))).drop(
            "_sum"
        )

    @abstractmethod
    def _outputs(self, weighted_sum: str) -> dict[str, str]:
        """Return the SQL expression for each output column, given the weighted sum expression."""


@dataclass
class LinearModel(WeightedSum):
    """Adds a least-squares prediction, which is null for rows with a missing feature."""

    output: str = "prediction"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        penalty: float = 0.0,
        output: str = "prediction",
    ) -> Self:
        """Fit to rows with no missing values, choosing the minimum-norm solution if not unique.

        The ridge ``penalty`` does not apply to the intercept.
        """
        scatter = Scatter.of_table(df, [*features, target])
        if scatter is None:
            return cls({}, None, 0, output)
        return cls._solving(scatter, features, penalty, output)

    @classmethod
    def fit_folds(
        cls,
        df: DataFrame,
        n_folds: int,
        features: Sequence[str],
        target: str,
        penalty: float = 0.0,
        output: str = "prediction",
    ) -> list[Self]:
        """Fit one model per fold, each trained on all other folds."""
        folds = Scatter.of_folds(df, [*features, target], n_folds)
        return [
            cls._solving(_merge_training_folds(folds, i), features, penalty, output)
            for i in range(n_folds)
        ]

    @classmethod
    def _solving(
        cls, scatter: Scatter, features: Sequence[str], penalty: float, output: str
    ) -> Self:
        slopes, intercept = scatter.solve(penalty)
        return cls(
            dict(zip(features, slopes.tolist())), intercept, scatter.pooled().n, output
        )

    def _outputs(self, weighted_sum: str) -> dict[str, str]:
        return {self.output: weighted_sum}


def ridge_curve(
    df: DataFrame,
    n_folds: int,
    features: Sequence[str],
    target: str,
    penalties: Sequence[float],
) -> DataFrame:
    """Compute the mean training and validation R2 for each penalty ``alpha`` in a single scan.

    ``df`` must have a fold column. Features are standardized once, across all folds, so that they
    are penalized equally.
    """
    folds = Scatter.of_folds(df, [*features, target], n_folds)
    pooled = reduce(Scatter.merge, folds).pooled()
    stddevs = np.linalg.norm(pooled.root[:, :-1], axis=0) / math.sqrt(pooled.n)
    scale = np.append(np.where(stddevs > 0, stddevs, 1.0), 1.0)
    held_out = [fold.divided(scale) for fold in folds]
    training = [_merge_training_folds(held_out, i) for i in range(n_folds)]

    def mean_r2(scatters: Sequence[Scatter], fits: Sequence[tuple]) -> float | None:
        scores = [scatter.r2(*fit) for scatter, fit in zip(scatters, fits)]
        return None if None in scores else sum(scores) / n_folds

    curve = []
    for penalty in penalties:
        fits = [scatter.solve(penalty) for scatter in training]
        curve.append((float(penalty), mean_r2(training, fits), mean_r2(held_out, fits)))
    schema = "alpha double, train_r2 double, validation_r2 double"
    return create_small_table(df.sparkSession, curve, schema)

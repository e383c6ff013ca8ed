"""Maximum-likelihood logistic regression using Newton's method.

On a few correlated features, MLlib's quasi-Newton solver takes a hundred scans or more per fit.
Newton's method takes about five, and each scan updates the models for all folds at once.
"""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.blocks import reduce_blocks
from tabwright.functions.frames import column, with_expressions
from tabwright.models.linear import WeightedSum
from tabwright.models.splits import FOLD
from tabwright.operators.projection import drop_incomplete_rows
from tabwright.operators.quantiles import summarize

# Convergence is quadratic near the optimum, so a step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5

# A mean loss this close to 0 indicates complete separation, where no finite optimum exists.
_SEPARATION_TOLERANCE = 1e-9

# Under quasi-complete separation, the coefficients diverge while the loss plateaus. An extreme
# outlier looks the same at first, but its influence decays by a factor of e per scan.
_STALL_TOLERANCE = 1e-13
_MAX_STALLED_SCANS = 64

_NO_FOLD = -1


class LossDerivatives(NamedTuple):
    """The total log loss, gradient and Hessian over a set of rows at given coefficients."""

    n: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def of_block(
        cls, design: np.ndarray, labels: np.ndarray, coefs: np.ndarray
    ) -> Self:
        margin = design @ coefs
        odds = np.exp(-np.abs(margin))
        min_class_prob = odds / (1 + odds)
        error = np.where(
            margin > 0, 1 - labels - min_class_prob, min_class_prob - labels
        )
        loss = np.log1p(odds) + np.maximum(np.where(labels > 0, -margin, margin), 0)
        hessian = (design.T * (min_class_prob / (1 + odds))) @ design
        return cls(len(labels), loss.sum(), error @ design, hessian)

    def merge(self, other: Self) -> Self:
        return self._make(left + right for left, right in zip(self, other))

    def newton_step(self) -> np.ndarray:
        """Return the Newton step, ignoring directions with zero curvature."""
        scale = np.sqrt(self.hessian.diagonal())
        scale[scale == 0] = 1.0
        scaled_hessian = self.hessian / np.outer(scale, scale)
        return (
            -np.linalg.lstsq(scaled_hessian, self.gradient / scale, rcond=1e-13)[0]
            / scale
        )

    def discriminant(self) -> np.ndarray:
        """Return the step from the origin to the linear discriminant, a near-optimal initial guess.

        At the origin the Newton step is the least-squares fit of the labels. Dividing that by its
        residual variance, and centring it between the classes, gives the discriminant.
        """
        step = self.newton_step()
        prior = 0.5 - self.gradient[-1] / self.n
        residual_var = (1 + self.gradient @ step / self.n) / 4
        if not (0 < prior < 1 and residual_var > _SEPARATION_TOLERANCE):
            return step
        r2 = 1 - residual_var / (prior * (1 - prior))
        coefs = step / (4 * residual_var)
        coefs[-1] += (0.5 - prior) * (1 - r2) / residual_var + np.log(
            prior / (1 - prior)
        )
        return coefs


@dataclass
class _OptimizerState:
    """Optimizer state for one model: the best coefficients (``point``) and the next ``step``."""

    point: np.ndarray
    step: np.ndarray
    loss: float = float("inf")
    n_rows: int = 0
    n_still: int = 0
    done: bool = False

    def advance(self, trial: LossDerivatives) -> None:
        """Accept the step if the loss did not increase; otherwise backtrack by halving it."""
        self.n_rows = trial.n
        if trial.loss <= self.loss:
            self.n_still = (
                self.n_still + 1
                if trial.loss >= (1 - _STALL_TOLERANCE) * self.loss
                else 0
            )
            self.point, self.loss = self.point + self.step, trial.loss
            self.step = (
                trial.newton_step() if self.point.any() else trial.discriminant()
            )
        else:
            self.step = self.step / 2
        if not np.isfinite([self.loss, *self.step]).all():
            raise UnfitData("the values are too large for logistic regression")
        converged = np.all(
            np.abs(self.step) <= _STEP_TOLERANCE * np.maximum(1, np.abs(self.point))
        )
        separated = (
            self.loss <= _SEPARATION_TOLERANCE * trial.n
            or self.n_still >= _MAX_STALLED_SCANS
        )
        self.done = bool(converged or separated)


@dataclass
class LogisticModel(WeightedSum):
    """Adds the ``probability`` of class 1, and a ``prediction`` of 1 where it exceeds 0.5."""

    log_loss: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        most_scans: int | None = None,
    ) -> Self:
        """Fit an unregularized model to rows with no missing features and a label of 0 or 1.

        Fitting stops on convergence or when separation is detected. Raises ``UnfitData`` if that
        takes more than ``most_scans`` scans, so a partially fitted model is never returned.
        """
        return cls._fit_without(df, [_NO_FOLD], features, label, most_scans)[0]

    @classmethod
    def fit_folds(
        cls,
        df: DataFrame,
        n_folds: int,
        features: Sequence[str],
        label: str,
        most_scans: int | None = None,
    ) -> list[Self]:
        """Fit one model per fold, each trained on all other folds."""
        return cls._fit_without(df, range(n_folds), features, label, most_scans)

    @classmethod
    def _fit_without(
        cls,
        df: DataFrame,
        folds: Sequence[int],
        features: Sequence[str],
        label: str,
        most_scans: int | None,
    ) -> list[Self]:
        valid_df = drop_incomplete_rows(df, features).filter(column(label).isin(0, 1))
        columns = [*features, label] if _NO_FOLD in folds else [*features, label, FOLD]
        dim = len(features)

        # Centre on the median so that an extreme outlier does not cost the other values precision.
        summaries = summarize(valid_df, features, [0.5], rank_error=0.25).values()
        centre = np.array([summary.quantiles[0.5] or 0.0 for summary in summaries])
        scale = np.array([summary.population_std or 1.0 for summary in summaries])

        def compute_derivatives(
            coefs_by_fold: dict[int, np.ndarray],
        ) -> dict[int, LossDerivatives]:
            def summarize_block(
                block: np.ndarray,
            ) -> Iterable[tuple[int, LossDerivatives]]:
                design = np.column_stack(
                    [(block[:, :dim] - centre) / scale, np.ones(len(block))]
                )
                for fold, coefs in coefs_by_fold.items():
                    train = slice(None) if fold == _NO_FOLD else block[:, -1] != fold
                    yield fold, LossDerivatives.of_block(
                        design[train], block[train, dim], coefs
                    )

            return reduce_blocks(valid_df, columns, LossDerivatives, summarize_block)

        states = {
            fold: _OptimizerState(np.zeros(dim + 1), np.zeros(dim + 1))
            for fold in folds
        }
        for n_scans in itertools.count():
            trial_coefs = {
                fold: s.point + s.step for fold, s in states.items() if not s.done
            }
            if trial_coefs and n_scans == most_scans:
                raise UnfitData(
                    f"logistic regression has not settled after {most_scans} scans"
                )
            derivatives_by_fold = (
                compute_derivatives(trial_coefs) if trial_coefs else {}
            )
            if not derivatives_by_fold:
                break
            for fold, derivatives in derivatives_by_fold.items():
                states[fold].advance(derivatives)

        def build_model(state: _OptimizerState) -> Self:
            if not state.n_rows:
                return cls({}, None, 0, None)
            coefs = state.point + state.step
            slopes = coefs[:dim] / scale
            return cls(
                dict(zip(features, slopes.tolist())),
                float(coefs[dim] - slopes @ centre),
                state.n_rows,
                float(state.loss / state.n_rows),
            )

        return [build_model(state) for state in states.values()]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        table = super().coefficient_table(spark)
        return with_expressions(table, {"log_loss": sql.number(self.log_loss)})

    def _outputs(self, weighted_sum: str) -> dict[str, str]:
        return {
            "probability": f"1 / (1 + exp(-{weighted_sum}))",
            "prediction": f"double({weighted_sum} > 0)",
        }

"""Cross-validation and validation curves for any MLlib estimator.

MLlib's ``CrossValidator`` assigns folds at random and reports one metric on held-out rows. This
module uses contiguous, optionally stratified folds, computes several metrics from the same fitted
models, and can also score the training rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.frames import column, create_small_table, stack
from tabwright.models.linear import WeightedSum
from tabwright.models.metrics import (
    area_under_roc,
    classification_scores,
    regression_scores,
)
from tabwright.models.splits import FOLD, with_folds
from tabwright.models.tree import can_grow_together, grown_together
from tabwright.operators.steps import StepEstimator
from tabwright.session import cached, run_concurrently

CLASSIFIER_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
ERROR_METRICS = ("mse", "rmse", "mae")
REGRESSOR_METRICS = (*ERROR_METRICS, "r2")


@dataclass(frozen=True)
class Folds:
    """Contiguous folds ordered by the unique ``key``, assigned per class if ``stratified``."""

    key: str
    label: str
    n_folds: int = 10
    stratified: bool = True

    @contextmanager
    def assigned(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the cached labeled rows with their folds. Raise if too few to fill every fold."""
        class_cols = [self.label] if self.stratified else []
        labeled_df = df.filter(f"{sql.present(df.schema[self.label])} IS NOT NULL")
        with cached(
            with_folds(labeled_df, self.key, self.n_folds, *class_cols)
        ) as folds_df:
            class_counts = folds_df.groupBy(*map(column, class_cols)).count()
            n_classes, min_count = class_counts.agg(count("*"), F.min("count")).first()
            if self.stratified and (n_classes < 2 or min_count < self.n_folds):
                raise UnfitData(
                    f"each class of {self.label} needs at least {self.n_folds} rows"
                )
            if min_count < self.n_folds:
                raise UnfitData(f"too few rows for {self.n_folds} folds")
            yield folds_df


def cross_validate(
    df: DataFrame,
    estimator: Estimator,
    folds: Folds,
    metrics: Sequence[str] = CLASSIFIER_METRICS,
) -> DataFrame:
    """Return one row per ``metric`` with its unweighted ``mean_score`` over the held-out folds."""
    _validate_metrics(metrics)
    with folds.assigned(df) as folds_df:
        (models,) = _fit_per_fold(folds_df, estimator, [{}], folds)
        means = _mean_scores(
            held_out_predictions(folds_df, models, folds.label), [], metrics
        )
    report = [(metric, means[metric,]) for metric in metrics]
    return create_small_table(
        df.sparkSession, report, "metric string, mean_score double"
    )


@dataclass(frozen=True)
class Trial:
    """The per-fold models and mean scores for one parameter ``value``."""

    value: Any
    models: list[Transformer]
    train_score: float | None
    validation_score: float | None


def cross_validate_parameter(
    df: DataFrame,
    estimator: Estimator,
    parameter: str,
    values: Sequence[Any],
    folds: Folds,
    metric: str,
) -> list[Trial]:
    """Cross-validate each value of an estimator parameter. ``df`` must have folds assigned."""
    _validate_metrics([metric])
    param_maps = [{estimator.getParam(parameter): value} for value in values]
    by = ["variant", "held_out"]
    if can_grow_together(
        df, estimators := [estimator.copy(params) for params in param_maps]
    ):
        with grown_together(df, estimators, folds.key, folds.n_folds) as fitted_trees:
            scored = fitted_trees.predictions().withColumn("score", col("prediction"))
            compute_scores = partial(
                _mean_scores, scored, by, [metric], weight="n_rows"
            )
            fitted, means = run_concurrently(
                df.sparkSession, fitted_trees.models, compute_scores
            )
    else:
        fitted = _fit_per_fold(df, estimator, param_maps, folds)
        dfs = (
            _predict_all_folds(df, models, folds.label).withColumn("variant", lit(i))
            for i, models in enumerate(fitted)
        )
        means = _mean_scores(reduce(DataFrame.union, dfs), by, [metric])
    return [
        Trial(value, fitted[i], means[metric, i, False], means[metric, i, True])
        for i, value in enumerate(values)
    ]


def best_trial(trials: Sequence[Trial], metric: str) -> Trial:
    """Return the trial with the best validation score, breaking ties by the larger value."""
    sign = -1 if metric in ERROR_METRICS else 1
    if scored := [trial for trial in trials if trial.validation_score is not None]:
        return max(
            scored, key=lambda trial: (sign * trial.validation_score, trial.value)
        )
    raise UnfitData(f"{metric} is undefined on some fold")


def curve_table(df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, in order, with ``value``, ``n_rows`` and both mean scores."""
    n_rows = df.count()
    curve = create_small_table(
        df.sparkSession,
        [
            (i, n_rows, trial.train_score, trial.validation_score)
            for i, trial in enumerate(trials)
        ],
        "value int, n_rows bigint, train_score double, validation_score double",
    )
    value = lit([trial.value for trial in trials])[col("value")]
    return curve.withColumn("value", value).coalesce(1)


def validation_curve(
    df: DataFrame,
    estimator: Estimator,
    parameter: str,
    values: Sequence[Any],
    folds: Folds,
    metric: str = "roc_auc",
) -> DataFrame:
    """Return the mean training and validation scores for each parameter ``value``.

    A rising ``train_score`` without a rising ``validation_score`` indicates overfitting.
    """
    with folds.assigned(df) as folds_df:
        return curve_table(
            folds_df,
            cross_validate_parameter(
                folds_df, estimator, parameter, values, folds, metric
            ),
        )


def held_out_predictions(
    df: DataFrame, models: Sequence[Transformer], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's fold and ``actual`` with its out-of-fold ``prediction`` and ``score``."""
    if isinstance(models[0], WeightedSum):
        predictions = WeightedSum.transform_by_fold(df, models)
    else:
        dfs = (
            model.transform(df.filter(col(FOLD) == i)) for i, model in enumerate(models)
        )
        predictions = reduce(DataFrame.union, dfs)
    actual = column(label).alias("actual")
    return predictions.select(
        *map(column, keep), FOLD, actual, "prediction", _score(predictions)
    )


def _fit_per_fold(
    df: DataFrame, estimator: Estimator, param_maps: Sequence[dict], folds: Folds
) -> list[list[Transformer]]:
    """Fit one model per param map and held-out fold, indexed in that order.

    Regression trees and the library's own models fit all folds from shared scans. Other estimators
    are fitted concurrently.
    """

    def fit_all_folds(params: dict) -> list[Transformer]:
        return estimator.step_type.fit_folds(
            df, n_folds, **estimator.copy(params).options()
        )

    def fit_param_maps(fold: int) -> dict[int, Transformer]:
        return dict(estimator.fitMultiple(df.filter(col(FOLD) != fold), param_maps))

    spark, n_folds = df.sparkSession, folds.n_folds
    if can_grow_together(
        df, estimators := [estimator.copy(params) for params in param_maps]
    ):
        with grown_together(df, estimators, folds.key, n_folds) as fitted_trees:
            return fitted_trees.models()
    if isinstance(estimator, StepEstimator) and hasattr(
        estimator.step_type, "fit_folds"
    ):
        return run_concurrently(
            spark, *(partial(fit_all_folds, params) for params in param_maps)
        )
    by_fold = run_concurrently(
        spark, *(partial(fit_param_maps, fold) for fold in range(n_folds))
    )
    return [[models[i] for models in by_fold] for i in range(len(param_maps))]


def _predict_all_folds(
    df: DataFrame, models: Sequence[Transformer], label: str
) -> DataFrame:
    """Score all rows with every fold's model in one scan; ``held_out`` flags validation rows."""
    input_cols = [sql.quote(name) for name in df.columns]
    output_cols = []
    for model in models:
        predictions = model.transform(df)
        output = struct("prediction", _score(predictions)).alias(
            f"_output_{len(output_cols)}"
        )
        df = predictions.select(*input_cols, *output_cols, output)
        output_cols.append(df.columns[-1])
    stacked = stack(df, output_cols, keep=[FOLD, label])
    return stacked.selectExpr(
        f"_index AS {FOLD}",
        f"_index = {FOLD} AS held_out",
        f"{sql.quote(label)} AS actual",
        "_value.*",
    )


def _score(df: DataFrame) -> Column:
    """Return the class 1 score: the probability, falling back to the margin, then the prediction."""
    name = next(
        n for n in ("probability", "rawPrediction", "prediction") if n in df.columns
    )
    is_vector = isinstance(df.schema[name].dataType, VectorUDT)
    return (vector_to_array(col(name))[1] if is_vector else col(name)).alias("score")


def _mean_scores(
    scored: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    weight: str | None = None,
) -> dict[tuple, float | None]:
    """Average the scores over folds, keyed by ``(metric, *by)``; None if any fold's score is null.

    ``weight`` names a frequency weight column: the number of identical rows each row represents.
    """

    def collect_means(per_fold: DataFrame) -> dict[tuple, float | None]:
        metric_cols = [metric for metric in metrics if metric in per_fold.columns]
        means = [
            expr(f"IF(every({m} IS NOT NULL), avg({m}), NULL) AS {m}")
            for m in metric_cols
        ]
        rows = per_fold.groupBy(*by).agg(*means).collect() if metric_cols else []
        return {
            (metric, *row[: len(by)]): row[metric]
            for row in rows
            for metric in metric_cols
        }

    keys = [*by, FOLD]
    exploded_df = (
        scored.selectExpr("*", f"explode(sequence(1, {weight}))") if weight else scored
    )
    metric_dfs = [
        classification_scores(scored, "actual", "prediction", keys, weight),
        regression_scores(exploded_df, "actual", "prediction", keys, finite_r2=False),
        area_under_roc(scored, "actual", "score", keys, weight).withColumnRenamed(
            "auc", "roc_auc"
        ),
    ]
    results = run_concurrently(
        scored.sparkSession, *(partial(collect_means, df) for df in metric_dfs)
    )
    return {key: mean for result in results for key, mean in result.items()}


def _validate_metrics(metrics: Sequence[str]) -> None:
    supported = CLASSIFIER_METRICS + REGRESSOR_METRICS
    if unknown := [metric for metric in metrics if metric not in supported]:
        raise ValueError(f"unknown metrics {unknown}; choose from {supported}")

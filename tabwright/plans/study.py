"""Jobs that train two salary models on season records and compare their holdout metrics."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabwright.models.forest import ForestSettings, fit_forest
from tabwright.models.importances import importance_table
from tabwright.models.linear import LinearModel
from tabwright.models.metrics import fit_line, regression_scores
from tabwright.models.splits import Holdout
from tabwright.operators.correlation import correlate_with_target
from tabwright.operators.missing import gap_table
from tabwright.operators.ordering import with_content_key
from tabwright.operators.outliers import compare_rules
from tabwright.operators.steps import Chain
from tabwright.plans import recipes, samples
from tabwright.plans.exploration import build_exploration_reports
from tabwright.plans.outliers import SALARY_RULES
from tabwright.session import run_concurrently
from tabwright.sources import exports
from tabwright.sources.outputs import OutputVersion, publish
from tabwright.sources.tables import (
    COUNT_COLUMNS,
    COUNT_AND_SALARY_COLUMNS,
    SEASON_COLUMNS,
    read_table,
)


@dataclass(frozen=True)
class SalaryModels:
    """Linear regression and random forest models fitted on the same preprocessed data."""

    linear: LinearModel
    forest: PipelineModel

    @classmethod
    def fit(
        cls, prepared: DataFrame, key: str, n_rows: int, settings: ForestSettings
    ) -> Self:
        features = recipes.MODEL_FEATURES
        train_linear = partial(
            LinearModel.fit, prepared, features, "salary", output="linear_prediction"
        )
        train_forest = partial(
            fit_forest,
            prepared,
            key,
            features,
            "salary",
            settings,
            "forest_prediction",
            n_rows,
        )
        return cls(*run_concurrently(prepared.sparkSession, train_linear, train_forest))

    def predict(self, prepared: DataFrame, *keep: str) -> DataFrame:
        """Return the ``keep`` columns, preprocessed salary as ``target``, and both predictions."""
        scored = self.forest.transform(self.linear.transform(prepared))
        return scored.selectExpr(
            *keep, "salary AS target", "linear_prediction", "forest_prediction"
        )

    @staticmethod
    def scores(predictions: DataFrame) -> DataFrame:
        """Return one row of regression metrics per ``model``."""
        unpivoted = predictions.selectExpr(
            "target", "linear_prediction AS linear", "forest_prediction AS forest"
        ).unpivot("target", None, "model", "prediction")
        return regression_scores(unpivoted, "target", "prediction", by=["model"])


def salary_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the full study on a directory of CSV exports and return both models' holdout metrics.

    Preprocessing is fitted on all rows before the train/test split, and imputed salaries are used
    as labels. This data leakage is acceptable for exploration; use ``train_salary_models`` to
    estimate performance on unseen data.

    Publishes ``seasons`` and ``quarantine``; the exploration reports; ``salary_limits``, ``gaps``
    and ``salary_correlations``; and the ``prepared`` rows, ``coefficients``, ``importances``,
    ``predictions``, ``fit_line`` and ``scores``.
    """
    with publish(spark, output_dir) as output:
        seasons = exports.load(input_dir, output)
        _, scores = run_concurrently(
            spark,
            partial(_publish_analysis_reports, seasons, output),
            partial(_publish_models, seasons, output, forest),
        )
    return scores


def _publish_analysis_reports(seasons: DataFrame, output: OutputVersion) -> None:
    output.write_all(
        {
            **build_exploration_reports(seasons),
            "salary_limits": compare_rules(seasons, "salary", SALARY_RULES),
            "gaps": gap_table(seasons.select(*SEASON_COLUMNS)),
        }
    )


def _publish_models(
    seasons: DataFrame, output: OutputVersion, forest: ForestSettings
) -> DataFrame:
    # Exported rows have no key. A content-based key keeps the split independent of read order.
    keyed = with_content_key(seasons.select("export", *COUNT_AND_SALARY_COLUMNS)).drop(
        "export"
    )
    pipeline = Chain.fit(seasons, recipes.build_scaled_model_input_recipe())
    prepared = output.write("prepared", pipeline.transform(keyed))
    holdout = Holdout.fit(prepared, "row_id")
    train, test = holdout.split(prepared)
    models = SalaryModels.fit(train, "row_id", holdout.n_train, forest)
    predictions = output.write("predictions", models.predict(test, "row_id"))
    scores = models.scores(predictions).selectExpr(
        "model",
        f"{holdout.n_train}L AS n_train",
        "n_rows AS n_test",
        "mse",
        "rmse",
        "mae",
        "r2",
    )
    reports = {
        "salary_correlations": correlate_with_target(prepared, COUNT_COLUMNS, "salary"),
        "coefficients": models.linear.coefficient_table(output.spark),
        "importances": importance_table(output.spark, models.forest, top=20),
        "fit_line": fit_line(predictions, "target", "linear_prediction"),
        "scores": scores,
    }
    return output.write_all(reports)["scores"]


def train_salary_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train both salary models, fitting every step on the training set only.

    Returns both predictions for each record with a salary. Publishes these ``predictions``, the
    holdout ``scores``, ``coefficients`` and ``importances``, the fitted ``preparation`` pipeline,
    and the ``linear`` and ``forest`` models.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    labeled = samples.drop_missing_salaries(seasons).selectExpr(
        "record_id", *COUNT_AND_SALARY_COLUMNS, "salary AS raw_salary"
    )
    holdout = Holdout.fit(labeled, "record_id")
    with_test_flag = holdout.transform(labeled)
    pipeline = Chain.fit(
        with_test_flag.filter("NOT is_test"), recipes.build_scaled_model_input_recipe()
    )
    prepared = pipeline.transform(with_test_flag)
    models = SalaryModels.fit(
        prepared.filter("NOT is_test"), "record_id", holdout.n_train, forest
    )

    with publish(spark, output_dir) as output:
        pipeline.save(output.path_of("preparation"))
        models.linear.save(output.path_of("linear"))
        models.forest.save(output.path_of("forest"))
        predictions = output.write(
            "predictions",
            models.predict(prepared, "record_id", "raw_salary AS salary", "is_test"),
        )
        output.write_all(
            {
                "scores": models.scores(predictions.filter("is_test")),
                "coefficients": models.linear.coefficient_table(spark),
                "importances": importance_table(spark, models.forest),
            }
        )
    return predictions

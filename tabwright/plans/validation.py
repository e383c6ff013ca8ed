"""Train/test splits, cross-validation and hyperparameter tuning on the player seasons table."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.models import validation
from tabwright.models.forest import laid_out
from tabwright.models.linear import LinearModel, ridge_curve
from tabwright.models.logistic import LogisticModel
from tabwright.models.metrics import regression_scores
from tabwright.models.splits import Holdout, with_folds
from tabwright.models.tree import LeafShareTree, ShareTree
from tabwright.plans import samples
from tabwright.sources.outputs import publish
from tabwright.sources.tables import COUNT_COLUMNS, read_table

TREE_DEPTHS = (1, 2, 4, 8)
LEAF_PERMILLES = (1, 10, 100)
RIDGE_PENALTIES = (1, 10, 100, 1_000, 10_000, 100_000)


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 17
) -> DataFrame:
    """Assign exactly 20% of the records to the test set using a seeded random split.

    Writes the ``train`` and ``test`` outputs.
    """
    seasons_df = read_table(spark, data_dir, "player_seasons")
    holdout = Holdout.fit(seasons_df, "record_id", seed=seed)
    train_df, test_df = holdout.split(seasons_df)
    with publish(spark, output_dir) as output:
        output.write_all({"train": train_df, "test": test_df})
    n_test = lit(holdout.n_test).cast("bigint").alias("n_test")
    return holdout.transform(seasons_df).select("record_id", "is_test", n_test)


def kfold_assign(spark: SparkSession, data_dir: str, n_folds: int = 10) -> DataFrame:
    """Assign folds in ``record_id`` order, both unstratified and stratified by ``all_star``."""
    records_df = read_table(spark, data_dir, "player_seasons").select(
        "record_id", "all_star"
    )
    plain_folds_df = with_folds(records_df, "record_id", n_folds, output="plain_fold")
    folds_df = with_folds(
        plain_folds_df,
        "record_id",
        n_folds,
        stratify_by="all_star",
        output="stratified_fold",
    )
    return folds_df.drop("all_star")


def cross_validate_classifier(
    spark: SparkSession,
    data_dir: str,
    classifier: Estimator | None = None,
    n_folds: int = 10,
) -> DataFrame:
    """Cross-validate an all-star classifier, averaging five metrics over stratified folds.

    Defaults to logistic regression. An MLlib ``classifier`` receives the count columns in the
    standard ``features`` column and the class in ``label``.
    """
    classifier = classifier or LogisticModel.estimator(
        features=COUNT_COLUMNS, label="label"
    )
    folds = validation.Folds("record_id", "label", n_folds)
    labeled_df = _prepare_training_data(
        samples.load_all_star_dataset(spark, data_dir), "all_star", classifier
    )
    return validation.cross_validate(labeled_df, classifier, folds)


def validation_curve_tree_depth(
    spark: SparkSession,
    data_dir: str,
    classifier: Estimator | None = None,
    parameter: str = "maxDepth",
    values: Sequence[Any] = TREE_DEPTHS,
    score: str = "roc_auc",
    n_folds: int = 10,
) -> DataFrame:
    """Compute training and validation AUC of an all-star decision tree at each maximum depth.

    Override ``classifier``, ``parameter``, ``values`` or ``score`` to compute a different curve.
    Output columns are named after the parameter and the metric.
    """
    classifier = classifier or ShareTree(seed=42)
    folds = validation.Folds("record_id", "label", n_folds)
    labeled_df = _prepare_training_data(
        samples.load_all_star_dataset(spark, data_dir), "all_star", classifier
    )
    curve_df = validation.validation_curve(
        labeled_df, classifier, parameter, values, folds, score
    )
    metric_name = score.removeprefix("roc_")
    return curve_df.toDF(
        _to_snake_case(parameter),
        "n_rows",
        f"train_{metric_name}",
        f"validation_{metric_name}",
    )


def tune_salary_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressor: Estimator | None = None,
    parameter: str = "leafPermille",
    values: Sequence[Any] = LEAF_PERMILLES,
    score: str = "mae",
    n_folds: int = 10,
) -> DataFrame:
    """Tune one salary model hyperparameter, refit with the best value and predict a 20% holdout.

    Returns one row per record and parameter value. Training records get out-of-fold predictions;
    holdout records are predicted only by the refitted model. Defaults to a single decision tree
    tuned on minimum leaf size.
    Writes these ``predictions``, the validation ``curve`` and the holdout ``scores``.
    """
    regressor = regressor or LeafShareTree()
    labeled_df = _prepare_training_data(
        samples.salary_rows(spark, data_dir), "salary", regressor
    )
    holdout = Holdout.fit(labeled_df, "record_id")
    train_df, test_df = holdout.split(labeled_df)
    folds = validation.Folds("record_id", "label", n_folds, stratified=False)
    with folds.assigned(
        laid_out(train_df, "record_id", "label", holdout.n_train)
    ) as folds_df:
        trials = validation.cross_validate_parameter(
            folds_df, regressor, parameter, values, folds, score
        )
        best_trial = validation.best_trial(trials, score)
        best_model = regressor.fit(
            folds_df, {regressor.getParam(parameter): best_trial.value}
        )

        def build_trial_predictions(trial: validation.Trial) -> DataFrame:
            out_of_fold_df = validation.held_out_predictions(
                folds_df, trial.models, "label", ["record_id"]
            )
            holdout_df = (
                best_model.transform(test_df) if trial is best_trial else test_df
            )
            combined_df = out_of_fold_df.unionByName(
                holdout_df.withColumnRenamed("label", "actual"), True
            )
            return combined_df.select(
                "record_id",
                lit(trial.value).alias(_to_snake_case(parameter)),
                *("fold", col("actual").alias("salary"), "prediction"),
                lit(trial.validation_score).cast("double").alias(f"validation_{score}"),
                lit(trial is best_trial).alias("is_best"),
            )

        with publish(spark, output_dir) as output:
            predictions_df = output.write(
                "predictions",
                reduce(DataFrame.union, map(build_trial_predictions, trials)),
            )
            scores_df = regression_scores(
                predictions_df.filter("fold IS NULL"), "salary", "prediction"
            )
            output.write_all(
                {"curve": validation.curve_table(folds_df, trials), "scores": scores_df}
            )
    return predictions_df


def cross_validate_linear(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Return the linear salary model's metrics on each held-out fold to show their variability."""
    folds_df = with_folds(samples.salary_rows(spark, data_dir), "record_id", n_folds)
    models = LinearModel.fit_folds(folds_df, n_folds, COUNT_COLUMNS, "salary")
    predictions_df = validation.held_out_predictions(folds_df, models, "salary")
    scores_df = regression_scores(
        predictions_df, "actual", "prediction", by=["fold"], finite_r2=False
    )
    n_train = lit([model.n_rows for model in models]).cast("array<bigint>")[col("fold")]
    return scores_df.select(
        "fold",
        n_train.alias("n_train"),
        col("n_rows").alias("n_test"),
        "rmse",
        "mae",
        "r2",
    )


def validation_curve_ridge(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Compute training and validation R2 of the linear salary model for each ridge penalty."""
    folds_df = with_folds(samples.salary_rows(spark, data_dir), "record_id", n_folds)
    curve_df = ridge_curve(folds_df, n_folds, COUNT_COLUMNS, "salary", RIDGE_PENALTIES)
    return curve_df.withColumn("alpha", col("alpha").cast("int"))


def _prepare_training_data(
    df: DataFrame, target: str, estimator: Estimator
) -> DataFrame:
    """Rename ``target`` to ``label`` and vectorize the count columns if the estimator needs it."""
    labeled_df = df.withColumnRenamed(target, "label")
    if not estimator.hasParam("featuresCol"):
        return labeled_df
    return (
        VectorAssembler(inputCols=COUNT_COLUMNS, outputCol="features")
        .transform(labeled_df)
        .drop(*COUNT_COLUMNS)
    )


def _to_snake_case(parameter: str) -> str:
    return re.sub("(?=[A-Z])", "_", parameter).lower()

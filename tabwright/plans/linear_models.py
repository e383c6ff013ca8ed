"""Linear regression for salary and logistic regression for all-star status."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.models.linear import LinearModel
from tabwright.models.logistic import LogisticModel
from tabwright.models.metrics import fit_line, regression_scores
from tabwright.models.splits import Holdout
from tabwright.operators.encoding import OneHotEncoder, RareEncoder
from tabwright.operators.missing import MeanImputer
from tabwright.operators.steps import Chain
from tabwright.plans import recipes, samples
from tabwright.session import WIDE_TABLE_SETTINGS, unless_set
from tabwright.sources.outputs import publish
from tabwright.sources.tables import (
    CATEGORICAL_COLUMNS,
    COUNT_COLUMNS,
    COUNT_AND_SALARY_COLUMNS,
    SPLIT_COUNT_COLUMNS,
    read_table,
)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress salary on the count columns by least squares and return the coefficients."""
    model = LinearModel.fit(
        samples.salary_rows(spark, data_dir), COUNT_COLUMNS, "salary"
    )
    return model.coefficient_table(spark)


def linear_fit_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress salary on the perfectly collinear split counts, using the minimum-norm solution."""
    splits = read_table(spark, data_dir, "batting_splits")
    return LinearModel.fit(splits, SPLIT_COUNT_COLUMNS, "salary").coefficient_table(
        spark
    )


def linear_fit_encoded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress salary on the counts and one-hot encoded league, division, position and agency.

    Returns each record's fitted salary. Publishes the ``coefficients``.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    train_df = samples.drop_missing_salaries(seasons).select(
        "record_id", "salary", *COUNT_COLUMNS, *CATEGORICAL_COLUMNS
    )
    recipe = [
        MeanImputer.estimator(columns=COUNT_COLUMNS, require_values=True),
        RareEncoder.estimator(columns=CATEGORICAL_COLUMNS, min_share=0.01),
        OneHotEncoder.estimator(columns=CATEGORICAL_COLUMNS),
    ]
    encoded_df = Chain.fit(train_df, recipe).transform(train_df)
    _, target, *features = encoded_df.columns
    with unless_set(spark, WIDE_TABLE_SETTINGS):
        model = LinearModel.fit(encoded_df, features, target, output="fitted_salary")
    with publish(spark, output_dir) as output:
        output.write("coefficients", model.coefficient_table(spark))
    return model.transform(encoded_df).select("record_id", "salary", "fitted_salary")


def linear_holdout_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model on an 80/20 train/test split and predict salaries for both sets.

    Publishes the ``predictions``, plus ``scores`` and ``fit_line`` for the test set.
    """
    df = samples.salary_rows(spark, data_dir)
    flagged_df = Holdout.fit(df, "record_id").transform(df)
    model = LinearModel.fit(flagged_df.filter("NOT is_test"), COUNT_COLUMNS, "salary")
    scored_df = model.transform(flagged_df).select(
        "record_id", "salary", "is_test", "prediction"
    )
    with publish(spark, output_dir) as output:
        predictions = output.write("predictions", scored_df)
        test_df = predictions.filter("is_test")
        output.write_all(
            {
                "scores": regression_scores(test_df, "salary", "prediction"),
                "fit_line": fit_line(test_df, "salary", "prediction"),
            }
        )
    return predictions


def score_new_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical seasons and predict the salary for each incoming update.

    Publishes the ``model`` with its preprocessing steps, and the saved model's ``predictions``.
    """
    train_df = samples.drop_missing_salaries(
        read_table(spark, data_dir, "player_seasons").select(*COUNT_AND_SALARY_COLUMNS)
    )
    regression = LinearModel.estimator(
        features=recipes.MODEL_FEATURES, target="salary", output="predicted_salary"
    )
    fitted_chain = Chain.fit(
        train_df, [*recipes.build_model_input_recipe(), regression]
    )
    with publish(spark, output_dir) as output:
        model = output.save("model", fitted_chain)
        scored_df = model.transform(read_table(spark, data_dir, "season_updates"))
        predictions = scored_df.select(
            "update_id", "record_id", "predicted_salary"
        ).distinct()
        return output.write("predictions", predictions)


def all_star_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of all-star status on the counts and return the coefficients."""
    model = LogisticModel.fit(
        samples.load_all_star_dataset(spark, data_dir), COUNT_COLUMNS, "all_star"
    )
    return model.coefficient_table(spark)

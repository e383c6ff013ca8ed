"""End-to-end preprocessing jobs that turn raw tables into cleaned tables and model features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions.frames import stack_numbers, text_at
from tabwright.operators.automatic import fit_by_roles
from tabwright.operators.missing import gap_table
from tabwright.operators.ordering import with_position
from tabwright.operators.outliers import count_outliers
from tabwright.operators.steps import Chain
from tabwright.plans import recipes
from tabwright.session import WIDE_TABLE_SETTINGS, run_concurrently, unless_set
from tabwright.sources.outputs import publish
from tabwright.sources.tables import (
    COUNT_AND_SALARY_COLUMNS,
    SEASON_COLUMNS,
    read_table,
)


def clean_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank seasons by salary, clip salary outliers and mean-impute missing numeric values.

    Publishes ``seasons``, plus the ``salary_limits`` and ``gaps`` reports on the raw data.
    """
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *SEASON_COLUMNS
    )
    pipeline, ranked, missing_report = run_concurrently(
        spark,
        partial(Chain.fit, seasons, recipes.build_cleaning_recipe()),
        partial(with_position, seasons, "salary", "record_id"),
        partial(gap_table, seasons.drop("record_id")),
    )
    clip_step, _ = pipeline.steps
    tables = {
        "seasons": pipeline.transform(ranked).select(
            "record_id", "row_no", *SEASON_COLUMNS
        ),
        "salary_limits": count_outliers(
            seasons, "salary", {"quartile": clip_step.limits["salary"]}
        ),
        "gaps": missing_report,
    }
    with publish(spark, output_dir) as output:
        return output.write_all(tables)["seasons"]


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features from raw season records: clip, impute, derive, bin and scale.

    Publishes ``features``.
    """
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *SEASON_COLUMNS
    )
    pipeline = Chain.fit(seasons, recipes.build_feature_recipe())
    with publish(spark, output_dir) as output:
        return output.write("features", pipeline.transform(seasons))


def prepare_new_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform incoming updates using limits, means, bin edges and scales fitted on history.

    Publishes the fitted pipeline as ``preparation`` and applies the saved copy, as a downstream
    job would.
    """
    history = read_table(spark, data_dir, "player_seasons").select(
        *COUNT_AND_SALARY_COLUMNS
    )
    pipeline = Chain.fit(history, recipes.build_feature_recipe())
    with publish(spark, output_dir) as output:
        saved_pipeline = output.save("preparation", pipeline)
    updates = read_table(spark, data_dir, "season_updates").select(
        "update_id", *COUNT_AND_SALARY_COLUMNS
    )
    return saved_pipeline.transform(updates.distinct())


def prepare_by_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build model features from the splits table, preprocessing each column by its inferred role.

    Returns one row per record and feature. Publishes the wide table as ``features`` and the fitted
    pipeline as ``preparation``.
    """
    splits = read_table(spark, data_dir, "batting_splits")
    predictors = splits.drop("salary")
    with unless_set(spark, WIDE_TABLE_SETTINGS), publish(spark, output_dir) as output:
        pipeline = output.save(
            "preparation", fit_by_roles(predictors.drop("record_id"))
        )
        wide_df = output.write("features", pipeline.transform(predictors))

    _, *feature_columns = wide_df.columns
    return stack_numbers(wide_df, feature_columns, keep=["record_id"]).select(
        "record_id",
        text_at(feature_columns).alias("feature"),
        col("_value").alias("feature_value"),
    )

"""Jobs that profile missing values, relate missingness to salary, and impute."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import missing
from tabwright.sources.outputs import publish
from tabwright.sources.tables import SEASON_COLUMNS, get_measure_columns, read_table


def missing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the splits table columns that have missing values, by descending missing count."""
    return missing.gap_table(read_table(spark, data_dir, "batting_splits"))


def missing_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add missing-value flags so that missingness can be used as a feature.

    Returns a flag for every exported column. Publishes ``flagged_seasons``, the season table with
    a flag for each column that has missing values.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    with publish(spark, output_dir) as output:
        output.write("flagged_seasons", missing.with_missing_flags(seasons))
    flagged_df = missing.with_missing_flags(seasons, SEASON_COLUMNS)
    return flagged_df.select("record_id", *map(missing.flag_name, SEASON_COLUMNS))


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean salary of records with and without a missing value in each column."""
    salary_stats = missing.compute_target_stats_by_missingness(
        read_table(spark, data_dir, "player_seasons"), "salary"
    )
    return salary_stats.withColumnRenamed("n_targets", "n_salaries")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in every measure of the splits table with the column mean."""
    splits = read_table(spark, data_dir, "batting_splits")
    imputer = missing.MeanImputer.fit(splits, get_measure_columns(splits))
    return imputer.transform(splits).select("record_id", *imputer.means)

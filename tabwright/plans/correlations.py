"""Jobs that correlate columns with salary and detect redundant features."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import correlation
from tabwright.operators.steps import Chain
from tabwright.plans import recipes
from tabwright.sources.tables import COUNT_COLUMNS, get_measure_columns, read_table


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each measure in the splits table as strongly or weakly correlated with salary."""
    splits = read_table(spark, data_dir, "batting_splits")
    return correlation.correlate_with_target(
        splits, get_measure_columns(splits), "salary"
    )


def cleaned_salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate count columns with salary after clipping salaries and imputing missing values."""
    seasons = read_table(spark, data_dir, "player_seasons")
    cleaned_df = Chain.fit(seasons, recipes.build_cleaning_recipe()).transform(seasons)
    return correlation.correlate_with_target(cleaned_df, COUNT_COLUMNS, "salary").drop(
        "n_pairs"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all measures in the splits table."""
    splits = read_table(spark, data_dir, "batting_splits")
    return correlation.compute_correlation_matrix(splits, get_measure_columns(splits))


def correlated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures that are highly correlated with an earlier column and can be dropped."""
    splits = read_table(spark, data_dir, "batting_splits")
    return correlation.build_redundancy_report(splits, get_measure_columns(splits))

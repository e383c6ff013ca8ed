"""Category frequencies and grouped salary and performance statistics for the season table."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import categories
from tabwright.operators.roles import CATEGORY_ROLES, get_columns_by_role, infer_roles
from tabwright.sources.tables import (
    CATEGORICAL_COLUMNS,
    COUNT_AND_SALARY_COLUMNS,
    ID_COLUMNS,
    read_table,
)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every column inferred as categorical, most frequent first."""
    seasons = read_table(spark, data_dir, "player_seasons")
    roles = infer_roles(seasons.drop(*ID_COLUMNS, "salary"))
    return categories.compute_category_frequencies(
        seasons, get_columns_by_role(roles, *CATEGORY_ROLES)
    )


def rare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's count, proportion and mean salary to help identify rare ones."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return categories.compute_category_target_stats(
        seasons, CATEGORICAL_COLUMNS, "salary"
    )


def salary_mean_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and mean salary for each club."""
    return aggregate_salary_by_club(read_table(spark, data_dir, "player_seasons"))


def aggregate_salary_by_club(seasons: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_salaries`` and ``salary_mean`` for each club."""
    club_stats = categories.compute_target_mean_by_key(seasons, "club_id", "salary")
    return club_stats.withColumnRenamed("n_targets", "n_salaries")


def salary_mean_by_numeric_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary for each distinct value of every numeric column."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return categories.compute_target_mean_by_value(
        seasons, COUNT_AND_SALARY_COLUMNS, "salary"
    )


def feature_mean_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric column, grouped by all-star status."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return categories.compute_feature_means_by_target(
        seasons, COUNT_AND_SALARY_COLUMNS, "all_star"
    )

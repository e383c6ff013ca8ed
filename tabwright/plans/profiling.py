"""Data profiling jobs: table shapes, column types and roles, and numeric distributions."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators import distributions, profile
from tabwright.operators.ordering import head_and_tail
from tabwright.operators.quantiles import APPROX_RANK_ERROR
from tabwright.operators.roles import infer_roles, build_role_report
from tabwright.sources.outputs import publish
from tabwright.sources.tables import (
    COUNT_AND_SALARY_COLUMNS,
    get_measure_columns,
    read_table,
)

# Percentiles reported in the quantile tables.
PERCENTAGES = (0, 5, 25, 50, 75, 95, 99, 100)


def profile_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the wide splits table, returning one row per column.

    Publishes ``profile`` and ``head_and_tail``.
    """
    splits = read_table(spark, data_dir, "batting_splits")
    with publish(spark, output_dir) as output:
        written_tables = output.write_all(
            {
                "profile": profile.profile(splits, get_measure_columns(splits)),
                "head_and_tail": head_and_tail(splits, "record_id"),
            }
        )
    return written_tables["profile"]


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shape, column types and null counts of the season, update and report tables."""
    table_names = ["player_seasons", "season_updates", "scout_reports"]
    return _union_table_reports(spark, data_dir, table_names, profile.column_info)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column in the season table."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return profile.count_distinct(seasons, seasons.columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each season and report column using sketches."""
    table_names = ["player_seasons", "scout_reports"]
    return _union_table_reports(
        spark,
        data_dir,
        table_names,
        lambda df: profile.estimate_distinct(df, df.columns),
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role of each column in the splits table, such as categorical or numeric."""
    return build_role_report(
        spark, infer_roles(read_table(spark, data_dir, "batting_splits"))
    )


def head_and_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five season records by ``record_id``."""
    return head_and_tail(read_table(spark, data_dir, "player_seasons"), "record_id")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and twelve exact quantiles for the count and salary columns."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return profile.describe(
        seasons, COUNT_AND_SALARY_COLUMNS, profile.SUMMARY_QUANTILES
    )


def quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the count and salary columns, including the min and max."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return profile.build_percentile_table(
        seasons, COUNT_AND_SALARY_COLUMNS, PERCENTAGES
    )


def approx_quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantile table in fewer scans, within a relative rank error of 0.001."""
    seasons = read_table(spark, data_dir, "player_seasons")
    percentiles = profile.build_percentile_table(
        seasons, COUNT_AND_SALARY_COLUMNS, PERCENTAGES, APPROX_RANK_ERROR
    )
    return percentiles.withColumnRenamed("quantile", "estimate")


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a salary histogram with 100 equal-width bins."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return distributions.histograms(seasons, ["salary"], n_bins=100).drop("column_name")


def log_salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of ln(1 + salary) for better resolution at the dense low end."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return distributions.compute_log_histograms(seasons, ["salary"], n_bins=50).drop(
        "column_name"
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram for each measure column in the splits table."""
    splits = read_table(spark, data_dir, "batting_splits")
    return distributions.histograms(splits, get_measure_columns(splits), n_bins=20)


def boxplot_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for the count and salary columns.

    Publishes ``box_plots`` and the ``points`` beyond the whiskers, with their record IDs.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    box_stats, outlier_points = distributions.box_plots(
        seasons, COUNT_AND_SALARY_COLUMNS, keep=["record_id"]
    )
    with publish(spark, output_dir) as output:
        return output.write_all({"box_plots": box_stats, "points": outlier_points})[
            "box_plots"
        ]


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        build_report(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )
    return reduce(DataFrame.unionByName, reports)

"""Exploratory analysis of raw exports: infer column roles, then profile each column by role."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.frames import create_small_table
from tabwright.operators import categories, distributions, profile
from tabwright.operators.quantiles import summarize
from tabwright.operators.roles import (
    CATEGORY_ROLES,
    ColumnRole,
    RoleRule,
    get_columns_by_role,
)
from tabwright.sources import exports
from tabwright.sources.outputs import publish
from tabwright.sources.tables import (
    COUNT_AND_SALARY_COLUMNS,
    SEASON_COLUMNS,
    SEASON_SCHEMA,
)


def explore_seasons(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile a directory of CSV exports in a single job.

    Returns column roles, category frequencies, summary statistics and mean salaries in long format.
    Publishes the parsed ``seasons`` (so that reports do not re-parse the CSV files), the
    ``quarantine`` table and every report from ``build_exploration_reports``.
    """
    with publish(spark, output_dir) as output:
        seasons = exports.load(input_dir, output)
        reports = output.write_all(build_exploration_reports(seasons))

    summary_stats = reports["summaries"].withColumnsRenamed(
        {"n_values": "count", "min_value": "min", "max_value": "max"}
    )
    sections = {
        "role": reports["roles"],
        "share": reports["shares"].select("column_name", "category", "pct"),
        "summary": summary_stats.unpivot("column_name", None, "figure", "amount"),
        "salary_mean": reports["salary_means"],
    }
    long_dfs = (
        section.toDF("column_name", "item", "amount").select(
            lit(name).alias("report"),
            "column_name",
            col("item").cast("string"),
            col("amount").cast("double"),
        )
        for name, section in sections.items()
    )
    return reduce(DataFrame.unionByName, long_dfs)


def build_exploration_reports(seasons: DataFrame) -> dict[str, DataFrame]:
    """Build profiling reports for uncleaned season records, keyed by report name."""
    spark = seasons.sparkSession
    summaries = summarize(
        seasons, COUNT_AND_SALARY_COLUMNS, profile.SUMMARY_QUANTILES + profile.QUARTILES
    )
    n_distinct = profile.distinct_by_column(seasons, SEASON_COLUMNS, summaries)
    roles = {
        f.name: RoleRule().role(f.dataType, n_distinct[f.name]) for f in SEASON_SCHEMA
    }
    predictor_roles = {name: role for name, role in roles.items() if name != "salary"}
    numeric_columns = get_columns_by_role(roles, ColumnRole.NUMERIC)
    box_stats, points = distributions.box_plots(
        seasons, numeric_columns, ["file_id"], summaries
    )
    return {
        "roles": create_small_table(
            spark,
            [(name, role.value, n_distinct[name]) for name, role in roles.items()],
            "column_name string, column_role string, n_distinct bigint",
        ),
        "shares": categories.compute_category_frequencies(
            seasons, get_columns_by_role(predictor_roles, *CATEGORY_ROLES)
        ),
        "summaries": profile.build_summary_table(
            spark,
            {name: summaries[name] for name in numeric_columns},
            profile.SUMMARY_QUANTILES,
        ),
        "salary_means": categories.compute_target_mean_by_value(
            seasons, get_columns_by_role(predictor_roles, ColumnRole.NUMERIC), "salary"
        ),
        "salary_histogram": distributions.histograms(
            seasons, ["salary"], 100, summaries
        ),
        "log_salary_histogram": distributions.compute_log_histograms(
            seasons, ["salary"], 50
        ),
        "box_plots": box_stats,
        "box_plot_points": points,
    }

"""Jobs that detect, cap and remove outliers in salary and count columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if

from tabwright.functions import sql
from tabwright.operators import outliers, trimming
from tabwright.operators.outliers import NON_NEGATIVE_QUARTILE_RULE, OutlierLimits
from tabwright.operators.projection import replace_non_finite_with_null
from tabwright.operators.quantiles import APPROX_RANK_ERROR, compute_quantiles
from tabwright.sources.outputs import publish
from tabwright.sources.tables import (
    COUNT_AND_SALARY_COLUMNS,
    get_measure_columns,
    read_table,
)

SALARY_RULES = {
    "default": outliers.DEFAULT_RULE,
    "narrow": outliers.NARROW_RULE,
    "quartile": NON_NEGATIVE_QUARTILE_RULE,
}


def outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier limits for each batting splits measure and flag columns with outliers."""
    splits = read_table(spark, data_dir, "batting_splits")
    return outliers.build_limits_report(splits, get_measure_columns(splits))


def salary_limit_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the salary limits and outlier counts of the three preset rules."""
    seasons = read_table(spark, data_dir, "player_seasons")
    return outliers.compare_rules(seasons, "salary", SALARY_RULES)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records whose salary is an outlier, with a subset flagged for preview."""
    seasons = read_table(spark, data_dir, "player_seasons")
    outliers_df = OutlierLimits.fit(seasons, ["salary"]).outliers(seasons)
    return outliers.with_preview_flag(outliers_df, "record_id")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records whose salary is an outlier, keeping those with a missing salary."""
    seasons = read_table(spark, data_dir, "player_seasons")
    inliers_df = OutlierLimits.fit(seasons, ["salary"]).without_outliers(seasons)
    return replace_non_finite_with_null(inliers_df, ["salary"])


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the count and salary columns at their lower and upper outlier limits."""
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *COUNT_AND_SALARY_COLUMNS
    )
    return OutlierLimits.fit(seasons, COUNT_AND_SALARY_COLUMNS).transform(seasons)


def winsorize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip salaries to their interquartile range (IQR) limits, floored at zero."""
    seasons = read_table(spark, data_dir, "player_seasons")
    limits = OutlierLimits.fit(seasons, ["salary"], NON_NEGATIVE_QUARTILE_RULE)
    flagged = seasons.select(
        "record_id", "salary", limits.is_outlier().alias("was_clipped")
    )
    return limits.transform(flagged)


def approx_winsorize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip salaries using approximate quartiles; return the quartiles, raw and clipped salary."""
    seasons = read_table(spark, data_dir, "player_seasons")
    rule = NON_NEGATIVE_QUARTILE_RULE
    quartiles = compute_quantiles(
        seasons, ["salary"], rule.probabilities, APPROX_RANK_ERROR
    )
    q1, q3 = quartiles["salary"].values()
    lower, upper = OutlierLimits.of(quartiles, rule).limits["salary"]
    return seasons.selectExpr(
        "record_id",
        f"{sql.finite('salary')} AS salary",
        f"{sql.number(q1)} AS q1",
        f"{sql.number(q3)} AS q3",
        f"{sql.clip('salary', lower, upper)} AS clipped_salary",
    )


def remove_outliers_in_turn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers sequentially, by each count column and then salary, and return a step log.

    Publishes the remaining rows as ``survivors``.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    inliers_df, trim_log = trimming.trim_sequentially(seasons, COUNT_AND_SALARY_COLUMNS)
    with publish(spark, output_dir) as output:
        output.write("survivors", inliers_df)
    return trim_log


def trim_salaries_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove salary outliers and refit limits until no outliers remain; return an iteration log.

    Publishes the remaining rows as ``survivors``.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    inliers_df, trim_log = trimming.trim_until_stable(seasons, "salary")
    with publish(spark, output_dir) as output:
        output.write("survivors", inliers_df)
    return trim_log.withColumnRenamed("step_no", "round_no").drop("column_name")


def club_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's salary IQR limits, outlier count and capped mean salary."""
    club_seasons = read_table(spark, data_dir, "player_seasons").filter(
        "club_id IS NOT NULL"
    )
    club_summary = outliers.summarize_outliers_by_group(
        club_seasons, ["club_id"], "salary"
    )
    return club_summary.withColumnRenamed("n_values", "n_salaries")


def capped_mean_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value per event type after capping at limits fitted on all events."""
    events = read_table(spark, data_dir, "events")
    limits = OutlierLimits.fit(events, ["value"], NON_NEGATIVE_QUARTILE_RULE)
    flagged = events.filter("event_type IS NOT NULL").withColumn(
        "is_outlier", limits.is_outlier()
    )
    return (
        limits.transform(flagged)
        .groupBy("event_type")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_outlier").alias("n_outliers"),
            avg("value").alias("capped_mean"),
        )
    )

"""Feature engineering jobs that select, derive, sort, bin and scale columns."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import projection
from tabwright.operators.ordering import with_position
from tabwright.operators.quantiles import APPROX_RANK_ERROR
from tabwright.operators.scaling import Standardizer
from tabwright.plans import recipes
from tabwright.sources.outputs import publish
from tabwright.sources.tables import SEASON_COLUMNS, get_measure_columns, read_table


def feature_target_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the numeric features from the salary target, casting all to double.

    Returns both in one DataFrame. Publishes them separately as ``predictors`` and ``target``.
    """
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *SEASON_COLUMNS
    )
    df = projection.select_features_and_target(
        seasons, key="record_id", target="salary"
    )
    with publish(spark, output_dir) as output:
        output.write_all(
            {
                "predictors": df.drop("target"),
                "target": df.select("record_id", "target"),
            }
        )
    return df


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the home run columns from the splits table, excluding the day and night splits."""
    splits = read_table(spark, data_dir, "batting_splits")
    columns = projection.get_matching_columns(
        splits, "hm_run", exclude=["day_hm_run", "night_hm_run"]
    )
    return splits.select("record_id", *columns)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive home runs per at-bat and the ``stat_product`` interaction feature for each record."""
    derived_df = recipes.build_derived_feature_chain().transform(
        read_table(spark, data_dir, "player_seasons")
    )
    return derived_df.select("record_id", "hm_run_ratio", "stat_product")


def sort_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort records by salary, nulls last, and assign row numbers."""
    salaries = read_table(spark, data_dir, "player_seasons").select(
        "record_id", "salary"
    )
    return with_position(
        projection.replace_non_finite_with_null(salaries, ["salary"]),
        "salary",
        "record_id",
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin records into five labeled, equal-frequency performance tiers."""
    df = derive_features(spark, data_dir).drop("hm_run_ratio")
    return (
        recipes.build_tier_estimator(labels=recipes.TIER_LABELS).fit(df).transform(df)
    )


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin records into five tiers of roughly equal size using approximate quantiles."""
    df = derive_features(spark, data_dir).drop("hm_run_ratio")
    estimator = recipes.build_tier_estimator(
        rank_error=APPROX_RANK_ERROR, allow_empty_bins=True
    )
    return estimator.fit(df).transform(df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every measure in the splits table to zero mean and unit variance."""
    splits = read_table(spark, data_dir, "batting_splits")
    scaler = Standardizer.fit(splits, get_measure_columns(splits))
    scaled_df = scaler.transform(
        projection.replace_non_finite_with_null(splits, get_measure_columns(splits))
    )
    return scaled_df.select("record_id", *scaler.means)

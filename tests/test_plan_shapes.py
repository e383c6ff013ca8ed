"""Test the query plan properties that determine whether a job scales to a large cluster."""

import re
import uuid

import pytest

from tabwright.models.linear import LinearModel
from tabwright.operators import correlation, distributions, missing, profile
from tabwright.operators.roles import infer_roles
from tabwright.plans import (
    encodings,
    features,
    groups,
    outliers,
    preparation,
    scoring,
    validation,
)
from tests.support import read_pandas, count_input_records


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@pytest.mark.parametrize(
    "job",
    [
        outliers.cap_outliers,
        features.quantile_bins,
        encodings.rare_encode,
        validation.train_test_split,
        validation.kfold_assign,
    ],
    ids=lambda job: job.__name__,
)
def test_fitted_transforms_avoid_shuffles_joins_udfs_and_windows(spark, tables, job):
    assert not re.search(
        "Exchange|Join|Python|Window", get_physical_plan(job(spark, tables))
    )


@pytest.mark.parametrize(
    "job",
    [
        features.sort_with_position,
        outliers.club_salary_outliers,
        scoring.scout_scorecards,
        groups.rare_analysis,
    ],
    ids=lambda job: job.__name__,
)
def test_ranking_avoids_single_task_bottlenecks_and_cross_joins(spark, tables, job):
    plan = get_physical_plan(job(spark, tables))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|percentile|collect_", plan
    )


def test_prepare_features_scans_input_at_most_six_times(spark, larger_tables):
    n_read = count_input_records(
        spark, lambda: preparation.prepare_features(spark, larger_tables)
    )
    assert 1 < n_read / len(read_pandas(larger_tables, "player_seasons")) <= 6


def test_exact_auc_shuffles_distinct_scores_twice_and_partial_aggregates_once(
    spark, tables
):
    merge_plan, scores_plan = get_physical_plan(scoring.roc_auc(spark, tables)).split(
        "MapInArrow"
    )
    assert (merge_plan.count("Exchange"), scores_plan.count("Exchange")) == (1, 2)


def test_outlier_filters_are_pushed_down_to_parquet_scan(spark, tables):
    assert "PushedFilters: [IsNotNull(salary), Or(LessThan(salary" in get_physical_plan(
        outliers.outlier_rows(spark, tables)
    )


def test_scan_prunes_unused_columns(spark, tables):
    plan = get_physical_plan(outliers.winsorize_salary(spark, tables))
    assert "ReadSchema: struct<record_id:bigint,salary:double>" in plan


@pytest.mark.parametrize(
    "report",
    [
        lambda df: profile.describe(df, df.columns).collect(),
        lambda df: distributions.histograms(df, df.columns).collect(),
        lambda df: missing.compute_target_stats_by_missingness(df, "c0").collect(),
        lambda df: correlation.compute_correlation_matrix(df, df.columns).collect(),
        lambda df: LinearModel.fit(df, df.columns[1:], "c0"),
        infer_roles,
    ],
    ids=["describe", "histograms", "gaps", "correlation", "least_squares", "roles"],
)
def test_job_count_does_not_grow_with_column_count(spark, report):
    def count_report_jobs(n_columns: int) -> int:
        df = spark.range(200).selectExpr(
            *(f"id % {5 + i} AS c{i}" for i in range(n_columns))
        )
        return count_spark_jobs(spark, lambda: report(df))

    assert 0 < count_report_jobs(30) <= count_report_jobs(2)

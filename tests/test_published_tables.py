"""Test the side outputs that jobs publish in addition to the DataFrame they return."""

import numpy as np
import pytest

from tabwright.operators.steps import Chain
from tabwright.plans import (
    encodings,
    features,
    gaps,
    ingest,
    outliers,
    preparation,
    profiling,
)
from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import COUNT_COLUMNS, SEASON_COLUMNS
from tests.support import read_published_table, read_pandas, to_pandas


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    """Run a job on the edge-case tables; return its result and named outputs as pandas DataFrames."""

    def run_job(job, *table_names):
        result = job(spark, odd_tables, str(tmp_path))
        return [
            to_pandas(df)
            for df in (
                result,
                *(read_published_table(spark, tmp_path, n) for n in table_names),
            )
        ]

    return run_job


@pytest.fixture(scope="module")
def seasons(odd_tables):
    return read_pandas(odd_tables, "player_seasons").set_index("record_id").sort_index()


def test_updates_with_null_record_id_are_deduplicated_and_quarantined(run, odd_tables):
    _, quarantine = run(ingest.merge_season_updates, "quarantine")
    null_key_updates = read_pandas(odd_tables, "season_updates").query(
        "record_id.isna()"
    )
    assert (
        sorted(quarantine["update_id"])
        == sorted(set(null_key_updates["update_id"]))
        != []
    )


def test_every_report_is_either_encoded_or_quarantined(run, odd_tables):
    encoded, quarantine = run(encodings.ordinal_encode, "quarantine")
    reports = read_pandas(odd_tables, "scout_reports")
    assert sorted([*encoded["report_id"], *quarantine["report_id"]]) == sorted(
        reports["report_id"]
    )


def test_profile_publishes_head_and_tail(run, odd_tables):
    _, head_tail = run(profiling.profile_table, "head_and_tail")
    ids = sorted(read_pandas(odd_tables, "batting_splits")["record_id"])
    assert sorted(head_tail["record_id"]) == ids[:5] + ids[-5:]


def test_box_plot_publishes_points_beyond_whiskers(run):
    stats, points = run(profiling.boxplot_stats, "points")
    outlier_points = points.merge(stats).query(
        "observed < low_whisker or observed > high_whisker"
    )
    assert (
        len(points)
        == len(outlier_points)
        == (stats["n_below"] + stats["n_above"]).sum()
    )


def test_flags_are_published_only_for_columns_with_missing_values(
    spark, tables, tmp_path
):
    gaps.missing_flags(spark, tables, str(tmp_path))
    pdf = read_pandas(tables, "player_seasons")
    flag_cols = [f"{name}_na_flag" for name in pdf if pdf[name].hasnans]
    assert "agency_na_flag" in flag_cols and "record_id_na_flag" not in flag_cols
    assert read_published_table(spark, tmp_path, "flagged_seasons").columns == [
        *pdf,
        *flag_cols,
    ]


def test_cleaning_reports_outlier_and_missing_counts_of_raw_input(run, seasons):
    _, limits, missing_report = run(preparation.clean_seasons, "salary_limits", "gaps")
    (limit,) = limits.itertuples()
    assert limit.n_above == (seasons["salary"] > limit.up_limit).sum() > 0
    n_missing = missing_report.set_index("column_name")["n_missing"]
    assert dict(n_missing) == dict(seasons[list(SEASON_COLUMNS)].isna().sum())


def test_sequential_outlier_removal_retains_rows_within_all_limits(run, seasons):
    log, retained = run(outliers.remove_outliers_in_turn, "survivors")
    for step in log.itertuples():
        values = seasons[step.column_name]
        seasons = seasons[values.isna() | values.between(step.low_limit, step.up_limit)]
    assert sorted(retained["record_id"]) == list(seasons.index)


def test_iterative_trimming_leaves_no_outliers(run, seasons):
    log, retained = run(outliers.trim_salaries_until_stable, "survivors")
    salaries = seasons["salary"]
    for step in log.itertuples():
        q1, q3 = salaries.quantile([0.25, 0.75])
        is_outlier = (salaries < q1 - 1.5 * (q3 - q1)) | (
            salaries > q3 + 1.5 * (q3 - q1)
        )
        salaries = salaries[~is_outlier]
        assert (step.n_removed, step.n_left) == (is_outlier.sum(), len(salaries))
    assert step.n_removed == 0
    assert sorted(retained["record_id"]) == list(salaries.index)


def test_predictors_and_target_are_published_separately(run, seasons):
    _, predictors, target = run(features.feature_target_split, "predictors", "target")
    assert (list(predictors), list(target)) == (
        ["record_id", *COUNT_COLUMNS],
        ["record_id", "target"],
    )
    assert len(predictors) == len(target) == len(seasons)


def test_one_hot_wide_table_matches_sparse_output(run):
    sparse_pdf, wide_pdf = run(encodings.one_hot_encode, "encoded_seasons")
    indicators = wide_pdf.set_index("record_id").loc[:, "all_star":].iloc[:, 1:]
    row_idx, col_idx = np.nonzero(indicators.to_numpy())
    expected = zip(sparse_pdf["record_id"], sparse_pdf["indicator_no"])
    assert sorted(zip(indicators.index[row_idx], col_idx)) == sorted(expected)
    assert "league" not in wide_pdf


def test_encoded_update_columns_match_fitted_indicators(spark, run, tmp_path):
    sparse_pdf, wide_pdf = run(encodings.encode_new_seasons, "encoded_updates")
    _, one_hot = Chain.load(
        OutputFolder(spark, str(tmp_path)).latest().path_of("encoders")
    ).steps
    indicators = wide_pdf.loc[:, "all_star":].iloc[:, 1:]
    assert list(indicators) == [indicator.name for indicator in one_hot.indicators]
    counts = indicators.sum()
    assert dict(counts[counts > 0]) == dict(sparse_pdf["indicator_name"].value_counts())

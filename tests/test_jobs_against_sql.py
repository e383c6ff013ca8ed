"""Test every job expressible in SQL against DuckDB, on both regular and edge-case tables."""

import pytest

from tabwright.plans import (
    correlations,
    correlations_sql,
    encodings,
    encodings_sql,
    features,
    features_sql,
    gaps,
    gaps_sql,
    groups,
    groups_sql,
    ingest,
    ingest_sql,
    outliers,
    outliers_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    validation,
    validation_sql,
)
from tabwright.streaming import clubs, monitoring, results_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.infer_file_schemas: ingest_sql.FILE_SCHEMAS,
    ingest.merge_season_updates: ingest_sql.MERGED_SEASONS,
    profiling.profile_table: profiling_sql.TABLE_PROFILE,
    profiling.schema_info: profiling_sql.SCHEMA_INFO,
    profiling.distinct_counts: profiling_sql.DISTINCT_COUNTS,
    profiling.column_roles: profiling_sql.COLUMN_ROLES,
    profiling.head_and_tail_rows: profiling_sql.HEAD_AND_TAIL,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.quantile_table: profiling_sql.QUANTILE_TABLE,
    profiling.salary_histogram: profiling_sql.SALARY_HISTOGRAM,
    profiling.log_salary_histogram: profiling_sql.LOG_SALARY_HISTOGRAM,
    profiling.numeric_histograms: profiling_sql.MEASURE_HISTOGRAMS,
    profiling.boxplot_stats: profiling_sql.BOX_PLOTS,
    groups.category_summary: groups_sql.CATEGORY_SUMMARY,
    groups.rare_analysis: groups_sql.RARE_ANALYSIS,
    groups.salary_mean_by_club: groups_sql.SALARY_BY_CLUB,
    groups.salary_mean_by_numeric_value: groups_sql.SALARY_BY_VALUE,
    groups.feature_mean_by_target: groups_sql.FEATURE_MEANS,
    gaps.missing_table: gaps_sql.MISSING_VALUE_SUMMARY,
    gaps.missing_flags: gaps_sql.MISSING_FLAGS,
    gaps.missing_vs_target: gaps_sql.SALARY_BY_MISSINGNESS,
    gaps.impute_mean: gaps_sql.IMPUTED_MEASURES,
    outliers.outlier_limits: outliers_sql.MEASURE_LIMITS,
    outliers.salary_limit_presets: outliers_sql.LIMIT_PRESETS,
    outliers.outlier_rows: outliers_sql.OUTLIER_ROWS,
    outliers.remove_outliers: outliers_sql.INLIER_ROWS,
    outliers.cap_outliers: outliers_sql.CAPPED_VALUES,
    outliers.winsorize_salary: outliers_sql.WINSORIZED_SALARY,
    outliers.remove_outliers_in_turn: outliers_sql.SEQUENTIAL_TRIM_LOG,
    outliers.club_salary_outliers: outliers_sql.CLUB_OUTLIERS,
    outliers.capped_mean_by_event_type: outliers_sql.CAPPED_EVENT_MEANS,
    correlations.target_correlation: correlations_sql.SALARY_CORRELATIONS,
    correlations.cleaned_salary_correlation: correlations_sql.CLEANED_SALARY_CORRELATIONS,
    correlations.correlation_matrix: correlations_sql.CORRELATION_MATRIX,
    correlations.correlated_columns: correlations_sql.REDUNDANT_COLUMNS,
    features.feature_target_split: features_sql.PREDICTORS_AND_TARGET,
    features.select_by_name: features_sql.HOME_RUN_COLUMNS,
    features.derive_features: features_sql.DERIVED_FEATURES,
    features.sort_with_position: features_sql.SALARY_RANKS,
    features.quantile_bins: features_sql.TIERS,
    features.standard_scale: features_sql.SCALED_MEASURES,
    encodings.ordinal_encode: encodings_sql.GRADE_CODES,
    encodings.label_encode: encodings_sql.LABEL_CODES,
    encodings.one_hot_encode: encodings_sql.ACTIVE_INDICATORS,
    encodings.rare_encode: encodings_sql.RARE_ENCODED_CATEGORIES,
    encodings.encode_new_seasons: encodings_sql.ENCODED_UPDATES,
    preparation.clean_seasons: preparation_sql.CLEANED_SEASONS,
    preparation.prepare_features: preparation_sql.PREPARED_SEASONS,
    preparation.prepare_new_seasons: preparation_sql.PREPARED_UPDATES,
    preparation.prepare_by_roles: preparation_sql.FEATURES_BY_ROLE,
    scoring.regression_metrics: scoring_sql.REGRESSION_SCORES,
    scoring.prediction_fit_line: scoring_sql.FIT_LINE,
    scoring.classification_metrics: scoring_sql.CLASSIFICATION_SCORES,
    scoring.roc_auc: scoring_sql.ROC_AUC,
    scoring.scout_scorecards: scoring_sql.SCORECARDS,
    validation.kfold_assign: validation_sql.FOLDS,
    monitoring.stream_column_profile: results_sql.UPDATE_PROFILE,
    monitoring.stream_outlier_alerts: results_sql.OUTLIER_ALERTS,
    monitoring.stream_daily_errors: results_sql.DAILY_ERRORS,
    clubs.stream_salary_by_club: results_sql.CURRENT_SALARY_BY_CLUB,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_tables, job):
    assert_same_rows(job(spark, any_tables), run_sql(any_tables, SQL_BY_JOB[job]))

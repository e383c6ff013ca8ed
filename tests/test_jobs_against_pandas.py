"""Cross-check jobs against pandas where a job and its reference SQL could share the same bug."""

import re

import numpy as np
import pandas as pd
import pytest

from tabwright.plans import (
    gaps,
    groups,
    ingest,
    outliers,
    preparation,
    profiling,
    scoring,
)
from tabwright.sources.tables import COUNT_COLUMNS, COUNT_AND_SALARY_COLUMNS
from tests.support import read_pandas, to_pandas

SALARY_AGGREGATIONS = {"n_salaries": "count", "salary_mean": "mean"}


@pytest.fixture(scope="module")
def seasons(odd_tables) -> pd.DataFrame:
    return read_pandas(odd_tables, "player_seasons")


@pytest.fixture
def agrees(spark, odd_tables):
    """Return a function asserting that a job's output matches a pandas frame indexed by its key."""

    def assert_job_matches(job, expected: pd.DataFrame) -> None:
        expected = expected.sort_index()
        actual = to_pandas(job(spark, odd_tables), list(expected.index.names))
        assert actual.index.tolist() == expected.index.tolist()
        actual = actual[list(expected)].set_axis(expected.index)
        pd.testing.assert_frame_equal(
            actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
        )

    return assert_job_matches


def limits(
    values: pd.Series, p_low: float = 0.25, p_high: float = 0.75, floor: float = -np.inf
):
    q_low, q_high = values.quantile([p_low, p_high])
    return np.maximum(q_low - 1.5 * (q_high - q_low), floor), q_high + 1.5 * (
        q_high - q_low
    )


def features(train_df: pd.DataFrame, input_df: pd.DataFrame) -> pd.DataFrame:
    def clip_salary(df: pd.DataFrame) -> pd.DataFrame:
        salary = df["salary"].clip(*limits(train_df["salary"], floor=0))
        return df[list(COUNT_COLUMNS)].astype(float).assign(salary=salary)

    def derive_features(df: pd.DataFrame) -> pd.DataFrame:
        imputed = clip_salary(df).fillna(clip_salary(train_df).mean())
        ratio = imputed["hm_run"] / imputed["at_bat"].replace(0, np.nan)
        product = (
            imputed["hm_run"]
            * imputed["walks"]
            * imputed["c_hm_run"]
            * imputed["put_outs"]
        )
        return imputed.assign(hm_run_ratio=ratio, stat_product=product)

    train_features = derive_features(train_df)
    result = derive_features(input_df)
    bin_edges = train_features["stat_product"].quantile([0.2, 0.4, 0.6, 0.8])
    result["tier"] = bin_edges.searchsorted(result["stat_product"])
    for column, values in train_features.drop(columns="salary").items():
        if values.nunique() >= 10:
            result[column] = (result[column] - values.mean()) / values.std(ddof=0)
    return result


def test_prepared_history_and_updates_match_pandas(agrees, seasons, odd_tables):
    updates = read_pandas(odd_tables, "season_updates").drop_duplicates("update_id")
    agrees(
        preparation.prepare_features, features(seasons, seasons.set_index("record_id"))
    )
    agrees(
        preparation.prepare_new_seasons,
        features(seasons, updates.set_index("update_id")),
    )


def test_salary_by_missingness_matches_pandas(agrees, seasons):
    stats_by_column = {
        column: seasons["salary"].groupby(values.isna() * 1).agg(**SALARY_AGGREGATIONS)
        for column, values in seasons.items()
        if values.hasnans
    }
    agrees(
        gaps.missing_vs_target,
        pd.concat(stats_by_column, names=["column_name", "na_flag"]),
    )


def test_means_by_class_and_by_club_match_pandas(agrees, seasons):
    melted = seasons.melt(
        "all_star", COUNT_AND_SALARY_COLUMNS, "column_name", "feature_mean"
    )
    agrees(
        groups.feature_mean_by_target,
        melted.groupby(["all_star", "column_name"]).mean(),
    )
    salaries_by_club = seasons.groupby("club_id")["salary"]
    agrees(
        groups.salary_mean_by_club,
        salaries_by_club.agg(n_rows="size", **SALARY_AGGREGATIONS),
    )


def test_limit_presets_match_pandas(agrees, seasons):
    salaries = seasons["salary"]
    rules = {
        "default": (0.5, 0.95),
        "narrow": (0.72, 0.83),
        "quartile": (0.25, 0.75, 0),
    }
    bounds = {preset: limits(salaries, *rule) for preset, rule in rules.items()}
    rows = [
        (preset, lower, upper, sum(salaries < lower), sum(salaries > upper))
        for preset, (lower, upper) in bounds.items()
    ]
    columns = ["preset", "low_limit", "up_limit", "n_below", "n_above"]
    agrees(
        outliers.salary_limit_presets,
        pd.DataFrame(rows, columns=columns).set_index("preset"),
    )


def summarize_capped_values(
    values: pd.Series, lower: float, upper: float, **extra_stats
) -> pd.Series:
    n_outliers = ((values < lower) | (values > upper)).sum()
    return pd.Series(
        {
            "n_outliers": n_outliers,
            "capped_mean": values.clip(lower, upper).mean(),
            **extra_stats,
        }
    )


def test_outliers_by_club_match_pandas(agrees, seasons):
    def summarize_outliers(salaries: pd.Series) -> pd.Series:
        lower, upper = limits(salaries)
        return summarize_capped_values(
            salaries,
            lower,
            upper,
            n_salaries=salaries.count(),
            low_limit=lower,
            up_limit=upper,
        )

    stats_by_club = seasons.groupby("club_id")["salary"].apply(summarize_outliers)
    agrees(outliers.club_salary_outliers, stats_by_club.unstack())


def test_capped_means_by_event_type_match_pandas(agrees, odd_tables):
    events = read_pandas(odd_tables, "events")
    bounds = limits(events["value"], floor=0)
    stats_by_type = events.groupby("event_type")["value"].apply(
        lambda x: summarize_capped_values(x, *bounds, n_rows=len(x))
    )
    agrees(outliers.capped_mean_by_event_type, stats_by_type.unstack())


def test_scorecards_match_pandas(agrees, odd_tables):
    def compute_scorecard(group: pd.DataFrame) -> pd.Series:
        residuals = group["salary"] - group["salary_estimate"]
        label_pairs = group.query("all_star in [0, 1] and star_pick in [0, 1]")[
            ["all_star", "star_pick"]
        ]
        pos_scores, neg_scores = (
            group["star_chance"][group["all_star"] == label].dropna()
            for label in (1, 0)
        )
        pairwise_signs = pd.Series(
            np.sign(
                np.subtract.outer(pos_scores.to_numpy(), neg_scores.to_numpy())
            ).ravel()
        )
        return pd.Series(
            {
                "n_reports": len(group),
                "rmse": (residuals**2).mean() ** 0.5,
                "mae": residuals.abs().mean(),
                "f1": 2
                * label_pairs.prod(axis=1).sum()
                / max(label_pairs.sum().sum(), 1),
                "auc": (pairwise_signs.mean() + 1) / 2,
            }
        )

    reports = read_pandas(odd_tables, "scout_reports").drop_duplicates("report_id")
    agrees(
        scoring.scout_scorecards,
        reports.groupby("scout_id").apply(compute_scorecard, include_groups=False),
    )


def test_inferred_file_schemas_match_pandas(agrees, odd_tables):
    tokens_by_field = {}
    for line in read_pandas(odd_tables, "season_lines").itertuples():
        tokens = line.line_text.split(",")
        if len(tokens) == 20 and tokens[0] != "AtBat":
            for field_no, token in enumerate(tokens, start=1):
                tokens_by_field.setdefault((line.file_id, field_no), []).append(token)

    def profile_field(tokens: list[str]) -> tuple:
        values = [token for token in tokens if token not in ("NA", "N/A", "")]
        numeric_matches = [
            re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", token) for token in values
        ]
        dtype = "string"
        if all(numeric_matches):
            dtype = (
                "bigint"
                if numeric_matches and not any(match[1] for match in numeric_matches)
                else "double"
            )
        return dtype, len(values), len(tokens) - len(values)

    index = pd.MultiIndex.from_tuples(tokens_by_field, names=["file_id", "field_no"])
    columns = ["inferred_type", "n_values", "n_missing"]
    agrees(
        ingest.infer_file_schemas,
        pd.DataFrame(map(profile_field, tokens_by_field.values()), index, columns),
    )


@pytest.mark.parametrize(
    ("job", "salary", "bin_no"),
    [
        (profiling.salary_histogram, 2047.97, 49),
        (profiling.salary_histogram, 1e300, 50),
        (profiling.log_salary_histogram, 2400.0, 24),
    ],
)
def test_histogram_of_constant_column_follows_bin_formula(
    spark, tmp_path, job, salary, bin_no
):
    pd.DataFrame({"salary": [salary] * 3}).to_parquet(
        tmp_path / "player_seasons.parquet"
    )
    non_empty_bins_df = (
        job(spark, str(tmp_path)).where("n_rows > 0").select("bin_no", "n_rows")
    )
    assert non_empty_bins_df.collect() == [(bin_no, 3)]

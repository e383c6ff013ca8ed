import math

import numpy as np
import pandas as pd
import pytest

from tabwright import UnfitData
from tabwright.operators import missing, outliers, trimming
from tabwright.operators.outliers import NON_NEGATIVE_QUARTILE_RULE, OutlierLimits
from tabwright.operators.upsert import get_latest_per_key, upsert
from tests.support import table, values


def test_missing_percentage_rounds_half_to_even(spark):
    df = table(spark, one=[None] + [1] * 31, three=[math.nan] * 3 + [1.0] * 29)
    assert missing.gap_table(df).collect() == [
        ("three", 3, 3, 9.38, 1),
        ("one", 2, 1, 3.12, 2),
    ]


def test_flags_only_columns_with_missing_values(spark):
    flagged_df = missing.with_missing_flags(
        table(spark, x=[1.0, math.inf], text=["", "a"])
    )
    assert flagged_df.columns == ["id", "x", "text", "x_na_flag"]
    assert values(flagged_df, "x_na_flag") == [0, 1]


def test_mean_imputer_preserves_fractional_mean(spark):
    df = table(spark, whole=[1, 2, None], void=[None] * 3)
    imputed_df = missing.MeanImputer.fit(df, ["whole", "void"]).transform(df)
    assert (values(imputed_df, "whole"), values(imputed_df, "void")) == (
        [1, 2, 1.5],
        [None] * 3,
    )
    with pytest.raises(UnfitData, match="void"):
        missing.MeanImputer.fit(df, ["whole", "void"], require_values=True)


def test_boundary_and_missing_values_are_not_outliers(spark):
    df = table(spark, x=[0.0, 1.0, 9.0, 9.5, None, math.nan, math.inf])
    limits = OutlierLimits({"x": (1.0, 9.0)})
    assert values(limits.outliers(df), "id") == [0, 3]
    assert values(limits.without_outliers(df), "id") == [1, 2, 4, 5, 6]
    assert values(limits.transform(df), "x") == [1, 1, 9, 9, None, None, None]


def test_column_without_limits_is_unchanged(spark):
    limits = OutlierLimits.fit(
        table(spark, x=[None]), ["x"], NON_NEGATIVE_QUARTILE_RULE
    )
    new_df = table(spark, x=[-5.0])
    assert (values(limits.transform(new_df), "x"), limits.outliers(new_df).count()) == (
        [-5],
        0,
    )


def test_detects_zero_valued_outlier(spark):
    df = table(spark, x=[0] + [50] * 30, constant=[4] * 31)
    assert outliers.build_limits_report(df, ["x", "constant"]).collect() == [
        ("x", 50, 50, True),
        ("constant", 4, 4, False),
    ]


def test_rejects_floor_above_upper_limit(spark):
    with pytest.raises(UnfitData, match="lower limit of x"):
        OutlierLimits.fit(
            table(spark, x=[-11, -10, -9]), ["x"], NON_NEGATIVE_QUARTILE_RULE
        )


@pytest.mark.parametrize(("n_rows", "n_shown"), [(0, 0), (10, 10), (11, 5)])
def test_preview_includes_all_rows_only_for_small_inputs(spark, n_rows, n_shown):
    flags = values(outliers.with_preview_flag(spark.range(n_rows), "id"), "in_preview")
    assert flags == [True] * n_shown + [False] * (n_rows - n_shown)


def test_trim_until_stable_matches_numpy(spark):
    remaining = np.random.default_rng(4).pareto(1.0, 4000)
    trimmed_df, log_df = trimming.trim_until_stable(
        table(spark, x=[*remaining, None, math.inf]), "x"
    )
    steps = log_df.collect()
    for step in steps:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        n_before = len(remaining)
        remaining = remaining[(remaining >= lower) & (remaining <= upper)]
        assert step[2:] == pytest.approx(
            (lower, upper, n_before - len(remaining), len(remaining) + 2)
        )
    assert [step.n_removed > 0 for step in steps] == [True] * (len(steps) - 1) + [False]
    assert trimmed_df.count() == len(remaining) + 2


def test_trim_sequentially_matches_pandas_on_correlated_columns(spark):
    rng = np.random.default_rng(11)
    common_factor = rng.pareto(1.0, 1000)
    remaining = pd.DataFrame(
        {name: common_factor * rng.lognormal(size=1000) for name in "abcd"}
    )
    trimmed_df, log_df = trimming.trim_sequentially(
        table(spark, **remaining), list(remaining), outliers.QUARTILE_RULE
    )
    for step in log_df.collect():
        q1, q3 = remaining[step.column_name].quantile([0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        n_before = len(remaining)
        remaining = remaining[remaining[step.column_name].between(lower, upper)]
        assert step[2:] == pytest.approx(
            (lower, upper, n_before - len(remaining), len(remaining))
        )
    assert values(trimmed_df, "id") == list(remaining.index)


def test_trimming_all_null_column_removes_no_rows(spark):
    df = table(spark, x=[None, None])
    for trimmed_df, log_df in trimming.trim_until_stable(
        df, "x"
    ), trimming.trim_sequentially(df, ["x"]):
        assert (trimmed_df.count(), log_df.collect()) == (
            2,
            [(1, "x", None, None, 0, 2)],
        )


def test_upsert_replaces_entire_row_with_latest_update(spark):
    target_df = table(spark, pay=[10, 20])
    updates_df = table(
        spark,
        id=[1, 1, 1, 2],
        at=[5, 5, None, None],
        no=[1, 2, 3, 4],
        pay=[1, None, 3, 4],
    )
    merged_df = upsert(
        target_df, get_latest_per_key(updates_df, "id", ["at", "no"]).drop("at"), "id"
    )
    assert sorted(merged_df.collect()) == [(0, 10, None), (1, None, 2), (2, 4, 4)]

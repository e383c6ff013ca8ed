import math
from datetime import date

import numpy as np
import pytest

from tabwright.operators import categories, distributions, profile
from tabwright.operators.roles import ColumnRole, RoleRule, infer_roles
from tests.support import table, to_pandas, values


def test_profile_counts_missing_and_distinct_values(spark):
    df = table(
        spark,
        x=[0.0, -0.0, math.nan, math.inf],
        huge=[2**60, 2**60 + 1, None, None],
        text=["", "a", "A", None],
        items=[[], [1], None, None],
        void=[None] * 4,
    )
    stats = {row.column_name: row for row in profile.profile(df).collect()}
    counts = {name: (row.n_null, row.n_distinct) for name, row in stats.items()}
    assert counts == {
        "id": (0, 4),
        "x": (2, 1),
        "huge": (2, 2),
        "text": (1, 3),
        "items": (2, None),
        "void": (4, 0),
    }
    assert (stats["id"].p25, stats["x"].std, stats["text"].mean) == (0.75, 0.0, None)


def test_empty_table_summaries_have_one_row_per_column(spark):
    empty_df = table(spark, x=[])
    assert profile.get_table_shape(empty_df).first() == (0, 2)
    assert values(profile.column_info(empty_df), "n_null", by="column_no") == [0, 0]
    assert dict(profile.count_distinct(empty_df, ["x"]).collect()) == {"x": 0}
    assert profile.estimate_distinct(empty_df, ["x"]).collect() == [("x", 0, 0)]
    assert profile.describe(empty_df, ["x"]).collect() == [("x", 0, *[None] * 7)]
    assert distributions.box_plots(empty_df, ["x"])[0].collect() == [
        ("x", *[None] * 5, 0, 0)
    ]
    assert distributions.histograms(empty_df, ["x"]).count() == 0


def test_role_inference_is_exact_at_cardinality_thresholds(spark):
    def cycle(n_distinct: int) -> list[int]:
        return [i % n_distinct for i in range(42)]

    df = table(
        spark,
        nine=[*cycle(9)[:-3], math.nan, -0.0, None],
        ten=cycle(10),
        twenty=list(map(str, cycle(20))),
        twenty_one=list(map(str, cycle(21))),
        flag=[True] * 42,
        day=[date(2024, 1, 1)] * 42,
    )
    assert infer_roles(df.drop("id")) == {
        "nine": ColumnRole.NUMERIC_CATEGORICAL,
        "ten": ColumnRole.NUMERIC,
        "twenty": ColumnRole.CATEGORICAL,
        "twenty_one": ColumnRole.HIGH_CARDINALITY,
        "flag": ColumnRole.NUMERIC_CATEGORICAL,
        "day": ColumnRole.OTHER,
    }


@pytest.mark.parametrize(
    ("threshold", "role"), [(200, "numeric"), (201, "numeric_categorical")]
)
def test_role_inference_is_exact_at_high_thresholds(spark, threshold, role):
    assert infer_roles(spark.range(200), RoleRule(fewest_numbers=threshold)) == {
        "id": role
    }


def test_histograms_match_numpy_and_keep_empty_bins(spark):
    samples = np.random.default_rng(3).exponential(10, 500)
    df = table(spark, x=samples, constant=[1.53] * 500, vast=[1e300] * 500)
    actual = to_pandas(
        distributions.histograms(df, df.columns[1:]), ["column_name", "bin_no"]
    )
    counts, edges = np.histogram(samples, 20)
    assert actual.loc["x", "n_rows"].tolist() == counts.tolist()
    np.testing.assert_allclose(actual.loc["x", "bin_high"], edges[1:])
    for name, bin_no in (("constant", 9), ("vast", 10)):
        assert actual.loc[name, "n_rows"].tolist() == [
            500 * (i == bin_no) for i in range(20)
        ]


def test_log_histogram_excludes_out_of_domain_values(spark):
    actual = distributions.compute_log_histograms(
        table(spark, x=[-5, -1, 0, 9]), ["x"], n_bins=2
    )
    assert values(actual, "n_rows", by="bin_no") == [1, 1]


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    stats, outliers = distributions.box_plots(
        table(spark, x=[0, 100, 101, 102]), ["x"], keep=["id"]
    )
    assert stats.collect() == [("x", 75.0, 100.5, 101.25, 75.0, 102.0, 1, 0)]
    assert outliers.collect() == [(0, "x", 0.0)]


def test_nulls_are_excluded_from_categories_but_counted_in_denominator(spark):
    df = table(
        spark, kind=["b", "a", "B", "B", None], pay=[1.0, math.nan, 2.0, 4.0, 9.0]
    )
    assert sorted(categories.compute_category_frequencies(df, ["kind"]).collect()) == [
        ("kind", "B", 2, 40.0, 1),
        ("kind", "a", 1, 20.0, 2),
        ("kind", "b", 1, 20.0, 3),
    ]
    assert sorted(
        categories.compute_category_target_stats(df, ["kind"], "pay").collect()
    ) == [
        ("kind", "B", 3, 2, 0.4, 3.0),
        ("kind", "a", 3, 1, 0.2, None),
        ("kind", "b", 3, 1, 0.2, 1.0),
    ]


def test_reports_are_empty_for_empty_column_list(spark):
    df = table(spark, pay=[1.0])
    assert categories.compute_category_frequencies(df, []).count() == 0
    assert categories.compute_target_mean_by_value(df, [], "pay").count() == 0
    assert [report.count() for report in distributions.box_plots(df, [])] == [0, 0]

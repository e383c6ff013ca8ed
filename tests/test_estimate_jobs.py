"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tabwright.plans import features, outliers, profiling, scoring
from tests.support import read_pandas, to_pandas


def allowed(values: pd.Series, p: float) -> tuple[float, float]:
    """Return the lower and upper bounds for quantile `p` at a relative rank error of 0.001."""
    return (
        values.quantile(max(0, p - 0.001), interpolation="lower"),
        values.quantile(min(1, p + 0.001), interpolation="higher"),
    )


@pytest.fixture(params=["larger_tables", "odd_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_tolerance(spark, data_dir):
    seasons = read_pandas(data_dir, "player_seasons")
    rows = profiling.approx_quantile_table(spark, data_dir).collect()
    assert len(rows) == 17 * 8
    for column, pct, n_values, estimate in rows:
        lower, upper = allowed(seasons[column], pct / 100)
        assert lower <= estimate <= upper
        assert n_values == seasons[column].count()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    tables = {
        name: read_pandas(data_dir, name)
        for name in ("player_seasons", "scout_reports")
    }
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 27 + 11
    for table_name, column, n_values, estimate in rows:
        assert n_values == tables[table_name][column].count()
        assert estimate == pytest.approx(tables[table_name][column].nunique(), rel=0.03)


def test_winsorizes_salaries_using_approx_quartiles(spark, data_dir):
    actual = to_pandas(outliers.approx_winsorize_salary(spark, data_dir), "record_id")
    salaries = (
        read_pandas(data_dir, "player_seasons")
        .set_index("record_id")["salary"]
        .sort_index()
    )
    ((q1, q3),) = actual[["q1", "q3"]].drop_duplicates().to_numpy()
    for p, estimate in ((0.25, q1), (0.75, q3)):
        lower, upper = allowed(salaries, p)
        assert lower <= estimate <= upper
    clipped = salaries.clip(max(0, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))
    np.testing.assert_array_equal(
        actual[["salary", "clipped_salary"]].T, [salaries, clipped]
    )


def test_approx_bin_edges_are_within_tolerance(spark, data_dir):
    actual = to_pandas(features.approx_quantile_bins(spark, data_dir))
    products = actual["stat_product"]
    tiers = actual["tier"]
    assert tiers.isna().equals(products.isna())
    for tier, p in enumerate([0.2, 0.4, 0.6, 0.8]):
        lower, upper = allowed(products, p)
        max_below = products[tiers <= tier].max()
        min_above = products[tiers > tier].min()
        assert max_below <= upper and lower < min_above and max_below < min_above


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    exact = scoring.roc_auc(spark, data_dir).first()
    assert scoring.approx_roc_auc(spark, data_dir).first() == pytest.approx(
        tuple(exact), abs=0.001
    )

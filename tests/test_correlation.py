from functools import reduce

import numpy as np
import pandas as pd
import pytest

from tabwright.operators.correlation import (
    PairwiseMoments,
    CorrelatedColumnDropper,
    compute_correlation_matrix,
    correlate_with_target,
)
from tests.support import table, to_pandas


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    is_first_half = np.arange(400) < 200
    return pd.DataFrame(
        {
            "base": base,
            "second_half": np.where(is_first_half, np.nan, base + rng.normal(size=400)),
            "constant_in_second_half": np.where(is_first_half, base, 0.1),
            "huge_in_first_half": np.where(is_first_half, 1e15, -base),
            "far_from_zero": 1e6 + base,
            "single": [1.0] + [np.nan] * 399,
            "void": np.nan,
        }
    )


def test_correlation_matrix_uses_pairwise_complete_rows(spark, awkward):
    columns = list(awkward)
    actual = to_pandas(compute_correlation_matrix(table(spark, **awkward), columns))
    matrix = actual.pivot(index="column_a", columns="column_b")
    np.testing.assert_allclose(
        matrix["correlation"].loc[columns, columns], awkward.corr(), atol=1e-9
    )
    non_null = awkward.notna().astype(int)
    np.testing.assert_array_equal(
        matrix["n_pairs"].loc[columns, columns], non_null.T @ non_null
    )


def test_target_correlations_match_pandas(spark, awkward):
    actual = correlate_with_target(
        table(spark, **awkward), list(awkward), "second_half"
    )
    actual = to_pandas(actual, "column_name")
    expected = awkward.corr()["second_half"].drop("second_half").sort_index()
    np.testing.assert_allclose(actual["correlation"], expected, atol=1e-9)
    assert actual["is_high"].tolist() == (expected.abs() > 0.6).tolist()


@pytest.mark.parametrize("n_blocks", [1, 7, 400])
def test_merged_moments_are_independent_of_block_count(awkward, n_blocks):
    block_moments = map(
        PairwiseMoments.of_block, np.array_split(awkward.to_numpy(), n_blocks)
    )
    matrix = reduce(PairwiseMoments.merge, block_moments).correlations().filled(np.nan)
    np.testing.assert_allclose(matrix, awkward.corr(), atol=1e-9)


def test_drops_column_correlated_with_another_dropped_column(spark):
    x, y = np.random.default_rng(6).normal(size=(2, 2000))
    df = table(spark, a=x, b=-(x + 0.4 * y), c=x + 0.9 * y, d=y)
    dropper = CorrelatedColumnDropper.fit(df, ["a", "b", "c", "d"])
    correlated_with = {
        name: list(earlier_columns)
        for name, earlier_columns in dropper.partners.items()
    }
    assert correlated_with == {"b": ["a"], "c": ["b"]}
    assert dropper.transform(df).columns == ["id", "a", "d"]


def test_correlations_are_null_for_empty_dataframe(spark):
    empty_df = table(spark, x=[])
    assert compute_correlation_matrix(empty_df, ["x"]).collect() == [
        ("x", "x", 0, None)
    ]
    assert correlate_with_target(empty_df, ["x"], "id").collect() == [
        ("x", 0, None, False)
    ]

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.operators import ordering, ranks
from tabwright.operators.quantiles import summarize, count_values_with_group_quantiles
from tabwright.operators.ranks import RankedColumns
from tests.support import table, to_pandas

PROBABILITIES = [0, 0.05, 0.25, 0.5, 0.72, 0.99, 1]
RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "skewed": RNG.lognormal(5, 2, 3000),
    "signed": RNG.normal(0, 1, 3000),
    "one_hot_value": np.where(RNG.random(3000) < 0.4, 7.25, RNG.normal(7, 1, 3000)),
    "narrow": 1e9 + RNG.random(3000) * 1e-3,
    "all_magnitudes": 10.0 ** RNG.uniform(-300, 150, 3000) * RNG.choice([-1, 1], 3000),
    "clusters_in_clusters": 1 + 2.0 ** -RNG.integers(1, 52, 3000),
}


def test_quantiles_are_exact_across_distributions(spark):
    summaries = summarize(
        table(spark, **DISTRIBUTIONS), list(DISTRIBUTIONS), PROBABILITIES
    )
    for name, values in DISTRIBUTIONS.items():
        actual = list(summaries[name].quantiles.values())
        np.testing.assert_allclose(
            actual, np.quantile(values, PROBABILITIES), rtol=1e-11
        )
        assert summaries[name].mean == pytest.approx(values.mean())
        assert summaries[name].sample_std == pytest.approx(values.std(ddof=1), rel=1e-3)


def test_rank_search_converges_over_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(ranks, "_CELLS_PER_CUT", 8)
    monkeypatch.setattr(ranks, "_FEWEST_PIECES", 8)
    ranked = RankedColumns(table(spark, x=DISTRIBUTIONS["narrow"]), ["x"])
    actual = ranked.values_at({"x": [17, 1500]})
    assert list(actual.values()) == list(np.sort(DISTRIBUTIONS["narrow"])[[17, 1500]])
    assert len(ranked.cells["x"]) < 100


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e150, 1e150) | st.sampled_from([None, math.nan, math.inf]),
        min_size=1,
    )
)
def test_quantiles_match_numpy(spark, values):
    summary = summarize(table(spark, x=values), ["x"], [0.25, 0.5])["x"]
    finite = [x for x in values if x is not None and math.isfinite(x)]
    expected = np.quantile(finite, [0.25, 0.5]).tolist() if finite else [None, None]
    assert summary.n == len(finite)
    assert list(summary.quantiles.values()) == pytest.approx(expected)


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    values = [0.0] * 7 + [1.0] + [1e15] * 93
    assert summarize(table(spark, x=values), ["x"], [0.07])["x"].quantiles == {
        0.07: 1.0
    }


def test_constant_column_has_exact_mean_and_zero_std(spark):
    summary = summarize(table(spark, x=[0.1] * 777), ["x"])["x"]
    assert (summary.mean, summary.sample_std, summary.n_distinct) == (0.1, 0.0, 1)


def test_approximate_quantiles_stay_within_rank_error(spark):
    summaries = summarize(
        table(spark, **DISTRIBUTIONS),
        list(DISTRIBUTIONS),
        PROBABILITIES,
        rank_error=0.01,
    )
    for name, values in DISTRIBUTIONS.items():
        estimates = summaries[name].quantiles
        assert list(estimates.values()) == sorted(estimates.values())
        assert (estimates[0], estimates[1]) == (values.min(), values.max())
        for p, estimate in estimates.items():
            assert np.quantile(values, max(0, p - 0.01), method="lower") <= estimate
            assert estimate <= np.quantile(values, min(1, p + 0.01), method="higher")


def test_bigints_beyond_double_precision_stay_exact(spark):
    keys = [-(2**63), *range(2**62, 2**62 + 50), 2**63 - 1]
    ranked = RankedColumns(table(spark, key=keys), ["key"], value_type="bigint")
    assert list(ranked.values_at({"key": [0, 20, 51]}).values()) == [
        keys[0],
        keys[20],
        keys[51],
    ]


def test_ranks_between_bounds_are_inclusive(spark):
    sorted_values = np.sort(DISTRIBUTIONS["narrow"])
    ranked = RankedColumns(table(spark, x=sorted_values), ["x"])
    low = sorted_values[100]
    high = sorted_values[2000]
    expected = range(
        sorted_values.searchsorted(low), sorted_values.searchsorted(high, side="right")
    )
    assert ranked.ranks_between("x", low, high) == expected
    assert not ranked.ranks_between("x", 0, 1)


def test_raises_when_values_change_between_scans(spark):
    def generate_random_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"x": np.random.default_rng().lognormal(size=batch.num_rows)}
            )

    nondeterministic_df = spark.range(200_000).mapInArrow(
        generate_random_batches, "x double"
    )
    with pytest.raises(RuntimeError, match="changed between scans"):
        for _ in range(5):
            summarize(nondeterministic_df, ["x"], PROBABILITIES)


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        summarize(table(spark, x=[1]), ["x"], [25])


def test_group_quantiles_are_correct_when_group_spans_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MOST_ROWS_PER_SLICE", 150)
    groups = RNG.choice(["hot"] * 20 + [None, *"abcdefgh"], 3000).tolist()
    df = table(
        spark, group=[*groups, "empty"], x=[*DISTRIBUTIONS["one_hot_value"], None]
    )
    actual = to_pandas(
        count_values_with_group_quantiles(df, ["group"], "x", {"q": 0.3})
    )

    values = pd.Series(DISTRIBUTIONS["one_hot_value"])
    expected = values.groupby(pd.Series(groups).fillna("-")).quantile(0.3)
    by_group = actual.fillna({"group": "-"}).groupby("group")
    np.testing.assert_allclose(by_group["q"].min()[expected.index], expected)
    assert by_group["q"].nunique(dropna=False).eq(1).all()
    assert (by_group["n"].sum()["empty"], actual["n"].sum()) == (0, 3000)

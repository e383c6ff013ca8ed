import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.operators import ordering
from tabwright.operators.ordering import (
    RangeSlices,
    head_and_tail,
    with_position,
    with_row_key,
)
from tests.support import table, to_pandas, values


@pytest.fixture
def many_slices(monkeypatch):
    monkeypatch.setattr(ordering, "MOST_ROWS_PER_SLICE", 150)


def test_missing_values_sort_last_and_key_breaks_ties(spark):
    df = table(spark, x=[None, 2.0, math.nan, 0.0, -0.0, -math.inf, 2.0])
    assert values(with_position(df, "x", "id"), "row_no") == [4, 2, 5, 0, 1, 6, 3]


def test_row_numbers_are_contiguous_across_partitions_and_output_is_sorted(
    spark, many_slices
):
    numbers = np.random.default_rng(1).choice([5.0] * 10 + list(range(20)), 2000)
    actual = to_pandas(with_position(table(spark, x=numbers).repartition(7), "x", "id"))
    assert actual["row_no"].tolist() == list(range(2000))
    assert actual["id"].tolist() == np.argsort(numbers, kind="stable").tolist()


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, many_slices):
    # Emit rows in a different order on each attempt to simulate a retry on other executors.
    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    df = spark.range(1200).selectExpr("id", "id % 3 AS x")
    numbered_rdd = with_position(df.mapInArrow(permute_rows, df.schema), "x", "id").rdd
    sc = spark.sparkContext
    partition_ids = list(range(numbered_rdd.getNumPartitions()))
    actual = sc.runJob(numbered_rdd, list, partition_ids[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    actual += sc.runJob(numbered_rdd, list, partition_ids[1::2])
    assert sorted(actual) == [(i, i % 3, i % 3 * 400 + i // 3) for i in range(1200)]


def test_skewed_group_is_spread_across_partitions(spark, many_slices):
    df = table(spark, group=[0, 1, 1] * 700)
    sizes = to_pandas(RangeSlices(df, [col("id")], ["group"]).rows)[
        "_slice"
    ].value_counts()
    assert len(sizes) == 14
    assert sizes.max() < 2 * 150


def test_running_totals_reset_per_group(spark, many_slices):
    rng = np.random.default_rng(2)
    groups = rng.choice(["hot"] * 30 + list("abcdefghijklmnop"), 2000)
    df = table(spark, group=groups, weight=rng.integers(0, 5, 2000))
    actual = to_pandas(
        RangeSlices(df, [col("id")], ["group"]).running_totals(col("weight")), "id"
    )
    weights = actual.groupby("group")["weight"]
    assert actual["_before"].equals(weights.cumsum() - actual["weight"])
    assert actual["_total"].equals(weights.transform("sum"))


def test_with_position_handles_empty_table(spark):
    assert with_position(table(spark, x=[]), "x", "id").count() == 0


def test_row_key_distinguishes_duplicates_and_preserves_order(spark):
    keyed_df = with_row_key(table(spark, x=[5, 5, 3, 5, 1]).drop("id"))
    assert values(keyed_df, "x", by="row_id") == [5, 5, 3, 5, 1]
    assert keyed_df.distinct().count() == 5


def test_head_and_tail_overlap_for_small_table(spark):
    head_tail_df = head_and_tail(table(spark, x=[7, 8]), "id").select("side", "id")
    assert head_tail_df.collect() == [
        ("head", 0),
        ("head", 1),
        ("tail", 0),
        ("tail", 1),
    ]

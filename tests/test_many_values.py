"""Test encoders and content keys on high-cardinality columns and heavily duplicated rows."""

import pandas as pd

from tabwright.operators.categories import compute_category_frequencies
from tabwright.operators.indicators import IndicatorIndexer
from tabwright.operators.labels import LabelEncoder
from tabwright.operators.ordering import with_content_key
from tests.support import table, to_pandas, values


def test_indicator_indexer_encodes_high_cardinality_column(spark):
    df = spark.range(12_000).selectExpr(
        "id", "id % 2 AS side", "format_string('%05d', id) AS x"
    )
    indexer = IndicatorIndexer.fit(df, ["side", "x"])
    expected = [(i, 0, "side_1") for i in range(1, 12_000, 2)]
    expected += [(i, i, f"x_{i:05d}") for i in range(1, 12_000)]
    assert len(indexer) == 12_000
    assert sorted(indexer.ones(df, "id").collect()) == sorted(expected)


def test_high_cardinality_ranking_is_distributed_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "IF(id < 3000, 'hot', string(id % 4000)) AS x",
        "string(NULL) AS none",
        "id % 2 AS side",
    )
    frequencies_df = compute_category_frequencies(df, ["x", "none", "side"])
    expected = []
    for column, labels in to_pandas(df).items():
        counts = labels.dropna().astype(str).value_counts().sort_index()
        ranked = enumerate(
            counts.sort_values(ascending=False, kind="stable").items(), 1
        )
        expected += [
            (column, label, n, 100 * n / 9000, rank) for rank, (label, n) in ranked
        ]
    assert sorted(frequencies_df.collect()) == sorted(expected)
    assert (
        to_pandas(frequencies_df.selectExpr("spark_partition_id()"))
        .value_counts()
        .max()
        < 2000
    )


def test_indicator_columns_are_split_into_tables_with_shared_join_key(spark):
    df = table(
        spark, kept=[7] * 6, x=[*"abcde", None], none=[None] * 6, y=[10, 2, 9, 2, 2, 2]
    )
    indicator_dfs = IndicatorIndexer.fit(df, ["x", "none", "y"]).tables(
        df, "id", width=4
    )
    parts = [to_pandas(indicator_df, "id") for indicator_df in indicator_dfs]
    expected = pd.get_dummies(
        to_pandas(df, "id"), columns=["x", "none", "y"], drop_first=True
    )
    assert [part.shape for part in parts] == [(6, 5), (6, 2)]
    pd.testing.assert_frame_equal(
        pd.concat(parts, axis=1).astype(int), expected.astype(int)
    )


def test_label_encoder_reuses_fitted_codes_on_new_data(spark):
    encoder = LabelEncoder.fit(table(spark, x=["b", "d", "a"]), ["x"])
    encoded_df = encoder.transform(table(spark, x=["d", "c", None]))
    assert values(encoded_df, "new_x_num") == [2, None, None]


def test_content_keys_are_unique_and_independent_of_partitioning(spark):
    df = table(
        spark, a=[1] * 120_000 + [None, 5, 2], b=[1] * 120_000 + [5, None, 2]
    ).drop("id")
    single_partition, multi_partition = (
        to_pandas(with_content_key(df.repartition(n)), "row_id") for n in (1, 7)
    )
    assert single_partition.equals(multi_partition) and single_partition.index.is_unique
    assert single_partition.value_counts(dropna=False).equals(
        to_pandas(df).value_counts(dropna=False)
    )

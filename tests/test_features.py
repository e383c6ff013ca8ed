import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import spark_partition_id

from tabwright import UnfitData
from tabwright.operators import projection
from tabwright.operators.automatic import fit_by_roles
from tabwright.operators.binning import QuantileBinner
from tabwright.operators.encoding import OneHotEncoder, OrdinalEncoder, RareEncoder
from tabwright.operators.labels import with_label_codes
from tabwright.operators.missing import MeanImputer
from tabwright.operators.scaling import Standardizer
from tabwright.operators.steps import Chain
from tabwright.session import unless_set
from tests.support import table, to_pandas, values


def test_column_exclusion_requires_exact_name_match(spark):
    df = table(spark, pay=[1], day_pay=[1], Pay2=[1], text=["a"])
    assert projection.get_matching_columns(df, "pay", exclude=["day_pay"]) == ["pay"]
    assert projection.get_numeric_columns(df, exclude=["id", "day_pay"]) == [
        "pay",
        "Pay2",
    ]
    assert projection.cast_columns(df, ["pay"], "string").dtypes[1] == ("pay", "string")


def test_product_does_not_overflow_and_division_by_zero_returns_null(spark):
    df = table(spark, a=[2**62, 0, 3], b=pa.array([8, None, 0], pa.int32()))
    chain = Chain(
        [
            projection.ProductFeature(["a", "b"], "çarpım"),
            projection.RatioFeature("a", "b", "ratio"),
        ]
    )
    assert values(chain.transform(df), "çarpım") == [2.0**65, None, 0]
    assert values(chain.transform(df), "ratio") == [2.0**59, None, None]


def test_bins_are_right_closed(spark):
    df = table(spark, x=[1, 2, 3, 4, 5, 6, None])
    binner = QuantileBinner.fit(df, "x", "bin", labels=list("abcde"))
    assert values(binner.transform(df), "bin") == [0, 0, 1, 2, 3, 4, None]
    assert values(binner.transform(table(spark, x=[-9, 99])), "bin_label") == ["a", "e"]


def test_rejects_duplicate_bin_edges_unless_allowed(spark):
    df = table(spark, x=[0, 0, 1, 2, 3, 4])
    with pytest.raises(UnfitData, match="repeat"):
        QuantileBinner.fit(df, "x", "bin")
    binner = QuantileBinner.fit(df, "x", "bin", allow_empty_bins=True)
    assert values(binner.transform(df), "bin") == [0, 0, 1, 2, 3, 4]


def test_standardizer_uses_population_stddev(spark):
    df = table(spark, x=[1, 3, None], constant=[0.1] * 3)
    scaled_df = Standardizer.fit(df, ["x", "constant"]).transform(df)
    assert (values(scaled_df, "x"), values(scaled_df, "constant")) == (
        [-1, 1, None],
        [0, 0, 0],
    )
    assert Standardizer.fit(df, ["x"], skip_categories=True).means == {}


def test_unknown_label_is_rejected_by_split_and_raises_in_transform(spark):
    df = table(spark, size=["large", "small", "Small", None])
    encoder = OrdinalEncoder("size", "code", ["small", "large"])
    encoded_df, rejected_df = encoder.split(df)
    assert (values(encoded_df, "code"), values(rejected_df, "id")) == ([1, 0], [2, 3])
    with pytest.raises(PySparkException, match="unknown size: Small"):
        encoder.transform(df.where("id = 2")).collect()


def test_rare_encoder_keeps_category_at_frequency_threshold(spark):
    df = table(spark, kind=["seven"] * 7 + ["six"] * 6 + [None] * 87)
    encoder = RareEncoder.fit(df, min_share=0.07)
    new_df = table(spark, kind=["seven", "six", "unseen", None])
    assert values(encoder.transform(new_df), "kind") == ["seven", "Rare", "Rare", None]


def test_one_hot_columns_are_ordered_by_value(spark):
    df = table(spark, n=[10, 2, 1, None], other=["kept"] * 4)
    encoded_df = OneHotEncoder.fit(df, ["n"]).transform(df)
    assert encoded_df.columns == ["id", "other", "n_2", "n_10"]
    assert [row[2:] for row in sorted(encoded_df.collect())] == [
        (0, 1),
        (1, 0),
        (0, 0),
        (0, 0),
    ]


def test_one_hot_encoder_resolves_column_name_collisions(spark):
    df = table(spark, c=["A", "a", "a.`b`", "nan", None])
    encoded_df = OneHotEncoder.fit(
        df, ["c"], drop_first=False, flag_gaps=True
    ).transform(df)
    assert encoded_df.columns == ["id", "c_A", "c_a__2", "c_a.`b`", "c_nan", "c_nan__2"]
    np.testing.assert_array_equal(to_pandas(encoded_df, "id"), np.eye(5))


def test_one_hot_encoder_rejects_too_many_categories(spark):
    with pytest.raises(UnfitData, match="more than 3 categories"):
        OneHotEncoder.fit(spark.range(4), ["id"], most_indicators=3)


def test_label_codes_follow_code_point_and_numeric_order(spark):
    df = table(spark, text=["\U0001d54d", "￮", "", None, "a"], n=[10, 2, 2, 1, None])
    encoded_df = with_label_codes(df, ["text", "n"])
    assert values(encoded_df, "new_text_num") == [3, 2, 0, None, 1]
    assert values(encoded_df, "new_n_num") == [2, 1, 1, 0, None]


def test_label_codes_too_large_to_broadcast_are_joined_without_skew(spark):
    df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 3 END AS x"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    }
    with unless_set(spark, shuffle_join_conf):
        encoded_df = with_label_codes(df, ["x"], broadcast_bytes=0)
        actual = to_pandas(encoded_df.withColumn("task", spark_partition_id()))
    assert len(actual) == 60_000
    assert actual["new_x_num"].equals(actual["x"] + 1)
    assert actual["task"].value_counts().max() < 60_000 / 5


def test_fit_by_roles_supports_special_column_names_and_save_load(spark, tmp_path):
    numbers = [*map(float, range(29)), math.nan]
    columns = {"a.b": numbers, "copy `1`": numbers, "ü x": [True, False] * 15}
    df = table(spark, **columns, name=list(map(str, numbers)))
    fitted_chain = fit_by_roles(df.drop("id"))
    fitted_chain.save(str(tmp_path / "steps"))
    loaded_chain = Chain.load(str(tmp_path / "steps"))

    assert loaded_chain == fitted_chain
    prepared = to_pandas(loaded_chain.transform(df), "id")
    assert list(prepared) == ["a.b", "ü x_true"]
    assert (prepared["a.b"].mean(), prepared["a.b"].std(ddof=0)) == pytest.approx(
        (0, 1)
    )
    with pytest.raises(TypeError, match="no MeanImputer"):
        MeanImputer.load(str(tmp_path / "steps"))


def test_steps_can_be_saved_and_loaded_in_mllib_pipeline(spark, tmp_path):
    df = table(spark, x=[1, 3, None])
    stages = [
        MeanImputer.estimator(columns=["x"]),
        VectorAssembler(inputCols=["x"], outputCol="v"),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    assembled_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert [vector[0] for vector in values(assembled_df, "v")] == [1, 3, 2]

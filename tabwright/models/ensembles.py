"""Convert trained trees to MLlib models that support JVM inference and standard persistence."""

import json
import time
from collections.abc import Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import SparkSession

from tabwright.functions.frames import create_small_table
from tabwright.models.binned import BinnedRows
from tabwright.models.growth import ROOT, Tree
from tabwright.session import run_concurrently, generate_temp_path
from tabwright.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int
        >
    >
"""

M = TypeVar("M", bound=Model)


def to_mllib_model(
    kind: type[M],
    estimator: Estimator,
    binned_rows: BinnedRows,
    trees: Sequence[Tree],
    weights: Sequence[float] | None = None,
) -> M:
    """Build an MLlib ensemble of class ``kind`` from trained trees and an estimator's parameters.

    PySpark can only construct these models by loading them, so the model is first written to the
    shared directory in MLlib's persistence format.
    """
    spark = binned_rows.blocks.sparkSession
    path = generate_temp_path(spark, "trees")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    dt_params = {
        name: params[name] for name in params if hasattr(DecisionTreeRegressor, name)
    }
    tree_rows = [
        (
            i,
            _metadata(
                spark, DecisionTreeRegressionModel, f"{estimator.uid}_{i}", dt_params
            ),
            w,
        )
        for i, w in enumerate(weights or [1.0] * len(trees))
    ]
    nodes = [
        (i, node)
        for i, t in enumerate(trees)
        for node in _iter_node_rows(t, binned_rows.cuts)
    ]
    tables = {
        "treesMetadata": create_small_table(spark, tree_rows, _TREE_SCHEMA),
        "data": create_small_table(spark, nodes, _NODE_SCHEMA),
    }
    run_concurrently(
        spark,
        *(
            partial(df.coalesce(1).write.parquet, f"{path}/{n}")
            for n, df in tables.items()
        ),
    )
    sizes = {"numFeatures": len(binned_rows.cuts), "numTrees": len(trees)}
    metadata = _metadata(spark, kind, estimator.uid, params, **sizes)
    files.write_text(spark, f"{path}/metadata/part-00000", metadata)
    return kind.load(files.escape_glob(path))


def _metadata(
    spark: SparkSession, kind: type, uid: str, params: dict, **extra_fields: int
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind.__name__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
            "paramMap": params,
            "defaultParamMap": {},
            **extra_fields,
        }
    )


def _iter_node_rows(tree: Tree, cuts: Sequence[np.ndarray]) -> Iterator[tuple]:
    mllib_ids = {node_id: i for i, node_id in enumerate(_depth_first(tree, ROOT))}
    for node_id, i in mllib_ids.items():
        node = tree.nodes[node_id]
        target_sum = node.count * node.mean
        impurity_stats = [node.count, target_sum, node.squares + target_sum * node.mean]
        split_data = -1.0, -1, -1, (-1, [], -1)
        if split := node.split:
            condition = split.feature, [float(cuts[split.feature][split.cut])], -1
            split_data = (
                split.gain,
                mllib_ids[2 * node_id],
                mllib_ids[2 * node_id + 1],
                condition,
            )
        yield i, node.mean, node.squares / node.count, impurity_stats, int(
            node.count
        ), *split_data


def _depth_first(tree: Tree, node_id: int) -> Iterator[int]:
    yield node_id
    if tree.nodes[node_id].split:
        yield from _depth_first(tree, 2 * node_id)
        yield from _depth_first(tree, 2 * node_id + 1)

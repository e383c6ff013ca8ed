"""Random forest regressors, trained on binned rows and returned as MLlib models."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, when

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.frames import column, select, text_at
from tabwright.models.binned import Block, assign_bins, binned, iter_row_blocks
from tabwright.models.ensembles import to_mllib_model
from tabwright.models.growth import Tree, grow_trees, compute_squared_deviations
from tabwright.sources import files

# Every tree is traversed once per partition, so tiny partitions add more overhead than they save.
_SINGLE_TASK_ROWS = 2_000
_MAX_ROWS_PER_TASK = 500_000

# Maximum depth supported by MLlib's node indexing.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    """Settings for bootstrapped squared-error trees that consider every feature at every split.

    A node is split if that reduces the error and each child gets at least ``min_leaf_share`` of all
    rows. A tree therefore has at most ``1 / min_leaf_share`` leaves regardless of data size, and
    leaf means become more precise with more data. Candidate splits come from ``n_bins`` quantiles.

    ``task_megabytes`` caps histogram memory, and so the nodes per scan. It does not affect results.
    """

    n_trees: int = 100
    min_leaf_share: float = 0.0025
    n_bins: int = 32
    max_depth: int = MAX_TREE_DEPTH
    seed: int = 42
    task_megabytes: int = 64


class Forest(PipelineModel):
    """A pipeline of an assembler and an MLlib forest, with vectorized batch prediction.

    MLlib traverses every tree row by row, which costs more than training. This class produces the
    same predictions one block at a time. Copying or saving it yields a plain ``PipelineModel``.
    """

    def __init__(
        self,
        assembler: VectorAssembler,
        model: RandomForestRegressionModel,
        trees: Sequence[Tree],
        cuts: Sequence[np.ndarray],
    ) -> None:
        super().__init__([assembler, model])
        self._leaves = [
            (tree.route_to(tree.leaves()), tree.leaf_means()) for tree in trees
        ]
        self._cuts = cuts

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (assembler, model), leaves, cuts = self.stages, self._leaves, self._cuts
        output = model.getPredictionCol()
        can_vectorize = (
            assembler.getHandleInvalid() == "error" and not model.getLeafCol()
        )
        if not can_vectorize or not output or output in dataset.columns:
            return super()._transform(dataset)

        @arrow_udf("double")
        def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            names = [str(i) for i in range(len(cuts))]
            # With a single input column, each batch is an array rather than a tuple.
            array_lists = (
                [batch] if len(cuts) == 1 else list(batch) for batch in batches
            )
            for rows in iter_row_blocks(
                pa.record_batch(arrays, names) for arrays in array_lists
            ):
                features = [values.to_numpy() for values in rows.columns]
                if any(np.isnan(feature).any() for feature in features):
                    raise UnfitData("a forest cannot predict for rows with gaps")
                totals = np.zeros(len(rows))
                block = Block((0, 0), assign_bins(features, cuts), totals)
                for route, means in leaves:
                    totals += route.lookup(means, block)
                yield pa.array(totals / len(leaves))

        features = [expr(sql.as_double(name)) for name in assembler.getInputCols()]
        predictions_df = dataset.withColumn(
            output, coalesce(predict(*features), lit(math.nan))
        )
        added_columns = [assembler.getOutputCol(), output]
        return select(
            assembler.transform(predictions_df), [*dataset.columns, *added_columns]
        )


def laid_out(
    rows: DataFrame, key: str, target: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition and sort training rows deterministically. Pass ``n_rows`` to skip the count.

    Random sampling depends on the layout, so it must be the same for any number of cores and when a
    partition is recomputed after executor loss. Each partition is sorted by target for cache
    locality, since adjacent rows then tend to update the same nodes.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if not n_rows:
        raise UnfitData("a tree needs at least one training row")
    n_tasks = math.ceil(
        max(math.sqrt(n_rows / _SINGLE_TASK_ROWS), n_rows / _MAX_ROWS_PER_TASK)
    )
    return rows.repartition(n_tasks, column(key)).sortWithinPartitions(
        column(target), column(key)
    )


def fit_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
    output: str = "prediction",
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit a random forest to rows with a unique ``key`` and no missing values.

    The model reads the ``features`` columns and adds ``output``. Pass ``n_rows`` to skip the count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = RandomForestRegressor(
        labelCol=target,
        predictionCol=output,
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        minWeightFractionPerNode=settings.min_leaf_share,
        maxBins=settings.n_bins,
        seed=settings.seed,
        maxMemoryInMB=settings.task_megabytes,
        featureSubsetStrategy="all",
    )
    trees = [
        Tree(
            settings.max_depth,
            settings.min_leaf_share * n_rows,
            seed=(settings.seed % 2**64, i),
        )
        for i in range(settings.n_trees)
    ]
    with binned(
        select(df, [key, *features, target]),
        expr(sql.array(map(sql.as_double, features))),
        target,
        settings.n_bins,
        settings.seed,
        n_trees=len(trees),
        key=key,
        n_rows=n_rows,
        layout=partial(laid_out, key=key, target=target, n_rows=n_rows),
    ) as binned_rows:
        grow_trees(binned_rows, trees, settings.task_megabytes)
        compute_squared_deviations(binned_rows, trees)
    model = to_mllib_model(RandomForestRegressionModel, estimator, binned_rows, trees)
    return Forest(assembler, model, trees, binned_rows.cuts)


def node_table(spark: SparkSession, path: str, features: Sequence[str]) -> DataFrame:
    """Return one row per node of the forest saved at ``path``.

    A sample goes to ``left_child`` if its ``feature`` is at most the ``threshold``. ``prediction``,
    ``impurity`` and ``n_samples`` are the mean, variance and size of the node's bootstrap sample.
    """
    nodes_df = spark.read.parquet(f"{files.escape_glob(path)}/stages/1_*/data")
    nodes_df = nodes_df.select("treeID", "nodeData.*")
    has_split = col("leftChild") >= 0
    return nodes_df.select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        (~has_split).alias("is_leaf"),
        when(has_split, text_at(features, "split.featureIndex")).alias("feature"),
        when(has_split, col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        when(has_split, col("leftChild")).alias("left_child"),
        when(has_split, col("rightChild")).alias("right_child"),
        "prediction",
        "impurity",
        col("impurityStats")[0].cast("bigint").alias("n_samples"),
    )

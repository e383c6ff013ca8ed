"""Decision trees designed for efficient tuning of maximum depth or minimum leaf size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from tabwright.functions.frames import column, number_at
from tabwright.models.binned import BinnedRows, Block, binned
from tabwright.models.ensembles import to_mllib_model
from tabwright.models.forest import MAX_TREE_DEPTH
from tabwright.models.growth import Tree, grow_trees, compute_squared_deviations
from tabwright.models.splits import FOLD
from tabwright.operators.projection import ColumnDropper
from tabwright.operators.steps import Step

_LEAF_COLUMN = "_leaf"
_PREDICTIONS_SCHEMA = f"variant int, {FOLD} int, held_out boolean, actual double, prediction double, n_rows bigint"


class ShareTree(DecisionTreeRegressor):
    """A regression tree that, given a 0/1 label, predicts the positive rate of each leaf.

    Its splits match those of a Gini tree. MLlib's classifier would also merge sibling leaves with
    the same majority class, which loses the ranking of a rare class.
    """

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, Transformer]]:
        """If only ``maxDepth`` varies, fit the deepest tree once and prune it to each depth.

        Trees grow level by level, so a shallower tree equals the top levels of the deepest one.
        """
        if any(set(params) != {self.maxDepth} for params in paramMaps):
            return super().fitMultiple(dataset, paramMaps)
        depths = [params[self.maxDepth] for params in paramMaps]
        deepest = self.fit(
            dataset, {self.maxDepth: max(depths), self.leafCol: _LEAF_COLUMN}
        )
        return enumerate([_prune_to_depth(deepest, depth) for depth in depths])


class LeafShareTree(Estimator, HasFeaturesCol, HasLabelCol):
    """A squared-error tree limited by minimum leaf size (``leafPermille``) rather than depth."""

    def __init__(
        self, leaf_permille: float = 10, n_bins: int = 64, seed: int = 42
    ) -> None:
        super().__init__()
        self.leafPermille = Param(
            self, "leafPermille", "a leaf's least thousandths of the rows"
        )
        self._set(leafPermille=leaf_permille)
        self.n_bins, self.seed = n_bins, seed

    def regressor(self) -> DecisionTreeRegressor:
        """Return the equivalent MLlib estimator."""
        return DecisionTreeRegressor(
            featuresCol=self.getFeaturesCol(),
            labelCol=self.getLabelCol(),
            minWeightFractionPerNode=self.getOrDefault(self.leafPermille) / 1000,
            maxDepth=MAX_TREE_DEPTH,
            maxBins=self.n_bins,
            seed=self.seed,
        )

    def _fit(self, dataset: DataFrame) -> DecisionTreeRegressionModel:
        if can_grow_together(dataset, [self]):
            with grown_together(dataset, [self]) as fitted_trees:
                return fitted_trees.models()[0][0]
        return self.regressor().fit(dataset)


def can_grow_together(df: DataFrame, estimators: Sequence[Estimator]) -> bool:
    """Return whether all are unweighted squared-error trees sharing numeric inputs and binning."""
    supported_types = DecisionTreeRegressor, ShareTree, LeafShareTree
    if not all(type(estimator) in supported_types for estimator in estimators):
        return False
    trees = _regressors(estimators)
    inputs = {
        (t.getFeaturesCol(), t.getLabelCol(), t.getMaxBins(), t.getSeed())
        for t in trees
    }
    if len(inputs) != 1 or any(tree.isSet(tree.weightCol) for tree in trees):
        return False
    (features_field,) = df.select(trees[0].getFeaturesCol()).schema
    return "nominal" not in features_field.metadata.get("ml_attr", {}).get("attrs", {})


@dataclass(frozen=True)
class GrownTrees:
    """Fitted ``trees``, indexed by regressor and then fold, with their binned training ``rows``."""

    rows: BinnedRows
    regressors: list[DecisionTreeRegressor]
    trees: list[list[Tree]]

    def models(self) -> list[list[DecisionTreeRegressionModel]]:
        """Convert ``trees`` to MLlib models."""
        trees = [tree for fold_trees in self.trees for tree in fold_trees]
        forest = to_mllib_model(
            RandomForestRegressionModel, RandomForestRegressor(), self.rows, trees
        )
        models = iter(forest.trees)
        return [
            [reg._copyValues(next(models), reg.extractParamMap()) for _ in fold_trees]
            for reg, fold_trees in zip(self.regressors, self.trees, strict=True)
        ]

    def predictions(self) -> DataFrame:
        """Score every row with the tree of each ``variant`` and fold by scanning the blocks.

        ``held_out`` is true for rows in the tree's validation fold. In blocks with only 0/1 labels,
        identical output rows are aggregated, with their count in ``n_rows``.
        """
        trees = [
            (
                variant,
                tree.route_to(tree.leaves())._replace(left_out=None),
                tree.left_out,
            )
            for variant, fold_trees in enumerate(self.trees)
            for tree in fold_trees
        ]
        means = [
            np.append(0, tree.leaf_means())
            for fold_trees in self.trees
            for tree in fold_trees
        ]

        def predict_block(block: Block, i: int) -> pa.RecordBatch:
            variant, route, fold = trees[i]
            leaves = route.numbers(block)
            held_out = block.folds == fold
            actual = block.target
            is_positive = actual == 1
            if (is_positive | (actual == 0)).all():
                group_keys = leaves * np.min_scalar_type(4 * len(means[i])).type(4)
                group_keys += 2 * held_out.view(np.uint8) + is_positive.view(np.uint8)
                counts = np.bincount(group_keys)
                group_keys = np.flatnonzero(counts)
                leaves = group_keys // 4
                held_out = group_keys % 4 >= 2
                actual = group_keys % 2.0
                n_rows = counts[group_keys]
            else:
                n_rows = np.ones(len(leaves), np.int64)
            return pa.record_batch(
                {
                    "variant": np.full(len(leaves), variant, np.int32),
                    FOLD: np.full(len(leaves), fold, np.int32),
                    "held_out": held_out,
                    "actual": actual,
                    "prediction": means[i].take(leaves),
                    "n_rows": n_rows,
                }
            )

        return self.rows.rows_from(len(trees), predict_block, _PREDICTIONS_SCHEMA)


@contextmanager
def grown_together(
    df: DataFrame,
    estimators: Sequence[Estimator],
    key: str | None = None,
    n_folds: int = 0,
) -> Iterator[GrownTrees]:
    """Fit each estimator once per held-out fold, or once on all rows if ``n_folds`` is 0.

    The rows are binned once, and all trees share each scan. See ``can_grow_together``.
    """
    regressors = _regressors(estimators)
    fold_sizes = dict(df.groupBy(FOLD).count().collect()) if n_folds else {}
    n_rows = sum(fold_sizes.values()) if n_folds else df.count()
    folds = range(n_folds) or [None]

    def get_limits(
        regressor: DecisionTreeRegressor, fold: int | None
    ) -> tuple[float, float]:
        min_rows = regressor.getMinWeightFractionPerNode() * (
            n_rows - fold_sizes.get(fold, 0)
        )
        return (
            max(min_rows, regressor.getMinInstancesPerNode()),
            regressor.getMinInfoGain(),
        )

    # Among trees that differ only in depth, fit just the deepest.
    deepest = {
        (get_limits(reg, fold), fold): Tree(
            reg.getMaxDepth(), *get_limits(reg, fold), left_out=fold
        )
        for fold in folds
        for reg in sorted(regressors, key=DecisionTreeRegressor.getMaxDepth)
    }
    first = regressors[0]
    full_trees = list(deepest.values())
    with binned(
        df,
        vector_to_array(column(first.getFeaturesCol())),
        first.getLabelCol(),
        first.getMaxBins(),
        first.getSeed(),
        n_trees=len(full_trees),
        key=key,
        n_rows=n_rows,
        n_folds=n_folds,
    ) as rows:
        grow_trees(rows, full_trees)
        compute_squared_deviations(rows, full_trees)
        trees = [
            [
                deepest[get_limits(reg, fold), fold].cut_back(reg.getMaxDepth())
                for fold in folds
            ]
            for reg in regressors
        ]
        yield GrownTrees(rows, regressors, trees)


def _regressors(estimators: Sequence[Estimator]) -> list[DecisionTreeRegressor]:
    return [
        est.regressor() if isinstance(est, LeafShareTree) else est for est in estimators
    ]


@dataclass
class LeafValues(Step):
    """Replaces each row's leaf index (numbered left to right) with that leaf's value."""

    values: list[float]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.output, number_at(self.values, f"int({_LEAF_COLUMN})")
        ).drop(_LEAF_COLUMN)


def _prune_to_depth(tree: DecisionTreeRegressionModel, depth: int) -> Transformer:
    """Prune a tree by mapping each leaf to the prediction of its ancestor at ``depth``."""
    if depth == tree.getMaxDepth():
        return PipelineModel([tree, ColumnDropper([_LEAF_COLUMN])])

    def get_leaf_values(node, levels: int) -> list[float]:
        n_leaves = node.numDescendants() // 2 + 1
        if levels == 0 or n_leaves == 1:
            return [node.prediction()] * n_leaves
        children = node.leftChild(), node.rightChild()
        return [
            value for child in children for value in get_leaf_values(child, levels - 1)
        ]

    # PySpark has no accessor for a tree's nodes.
    values = get_leaf_values(tree._java_obj.rootNode(), depth)
    return PipelineModel([tree, LeafValues(values, tree.getPredictionCol())])

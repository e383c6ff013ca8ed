"""Gradient-boosted regression trees, trained on binned rows and returned as an MLlib model."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from tabwright.functions.frames import column
from tabwright.models.binned import BinnedRows, Block, binned
from tabwright.models.ensembles import to_mllib_model
from tabwright.models.growth import Tree, grow_trees, compute_squared_deviations

# Residuals are cached at this interval. Each scan first applies any trees added since then.
_TREES_PER_CACHE = 10

# As in MLlib, trees after the first fit the negative gradient of squared error: twice the residual.
_LOSS_GRADIENT_SCALE = 2


class BoostedTrees(Estimator):
    """Fits a ``GBTRegressor`` model with squared-error loss on the numeric vector ``features``.

    If ``key`` is unique, the model does not depend on partitioning or row order.
    """

    def __init__(
        self,
        key: str,
        target: str,
        n_trees: int = 100,
        max_depth: int = 3,
        rate: float = 0.1,
        seed: int = 42,
    ) -> None:
        super().__init__()
        self.key = key
        self.regressor = GBTRegressor(
            labelCol=target,
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=rate,
            seed=seed,
        )

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        regressor = self.regressor
        trees = [Tree(regressor.getMaxDepth()) for _ in range(regressor.getMaxIter())]
        weights = [1.0, *(regressor.getStepSize() for _ in trees[1:])]
        rates = [1.0, *(_LOSS_GRADIENT_SCALE * weight for weight in weights[1:])]
        with binned(
            dataset,
            vector_to_array(column(regressor.getFeaturesCol())),
            regressor.getLabelCol(),
            regressor.getMaxBins(),
            regressor.getSeed(),
            key=self.key,
        ) as rows:
            for start in range(0, len(trees), _TREES_PER_CACHE):
                residual_rows = _with_residuals(rows, trees[:start], rates[:start])
                with (
                    residual_rows.cached() if start else nullcontext(rows)
                ) as cached_rows:
                    for i in range(start, min(start + _TREES_PER_CACHE, len(trees))):
                        grow_trees(
                            _with_residuals(
                                cached_rows, trees[start:i], rates[start:i]
                            ),
                            [trees[i]],
                        )
            compute_squared_deviations(rows, trees, rates)
        for tree in trees[1:]:
            _scale_tree(tree, _LOSS_GRADIENT_SCALE)
        return to_mllib_model(GBTRegressionModel, regressor, rows, trees, weights)


def _with_residuals(
    rows: BinnedRows, trees: Sequence[Tree], rates: Sequence[float]
) -> BinnedRows:
    """Return ``rows`` with the target replaced by the residuals after applying ``trees``."""
    stages = [
        (tree.route_to(tree.leaves()), rate * tree.leaf_means())
        for tree, rate in zip(trees, rates, strict=True)
    ]

    def compute_residuals(block: Block) -> np.ndarray:
        residuals = block.target.copy()
        for route, leaf_values in stages:
            route.subtract(leaf_values, block, residuals)
        return residuals

    return replace(rows, target_of=compute_residuals)


def _scale_tree(tree: Tree, factor: float) -> None:
    for node in tree.nodes.values():
        node.mean, node.squares = node.mean * factor, node.squares * factor**2
        if node.split:
            node.split = node.split._replace(gain=node.split.gain * factor**2)

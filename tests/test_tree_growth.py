"""Tests that trees trained on binned blocks match MLlib and need only a few input scans."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql.functions import array, col, expr, rand

from tabwright.models import binned, growth
from tabwright.models.boosting import BoostedTrees
from tabwright.models.ensembles import to_mllib_model
from tabwright.models.forest import ForestSettings, fit_forest
from tabwright.models.growth import ROOT, Tree, grow_trees, compute_squared_deviations
from tabwright.models.tree import LeafShareTree, ShareTree
from tabwright.models.validation import (
    Folds,
    _mean_scores,
    _predict_all_folds,
    cross_validate_parameter,
)
from tabwright.plans import forests, recipes, study, validation
from tests.support import (
    read_pandas,
    count_input_records,
    collect_stage_metrics,
    table,
    values,
)
from tests.test_plan_shapes import get_physical_plan

FEATURES = ["smooth", "skewed", "few", "constant"]
SMALL_FOREST = ForestSettings(n_trees=4)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    continuous, noise = rng.normal(size=(2, 3000))
    skewed = np.floor(rng.lognormal(1, 2, 3000))
    low_cardinality = rng.integers(0, 4, 3000)
    label = continuous * low_cardinality + np.log1p(skewed) + noise
    df = table(
        spark,
        smooth=continuous,
        skewed=skewed,
        few=low_cardinality,
        constant=[7] * 3000,
        label=label,
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def count_reads_per_row(
    spark, job, data_dir: str, table_name: str = "player_seasons", **options
) -> float:
    """Return the number of records a job reads, from files or cache, per row of the table."""
    n_read = count_input_records(spark, lambda: job(spark, data_dir, **options))
    return n_read / len(read_pandas(data_dir, table_name))


def assert_same_predictions(model, reference_model, df) -> None:
    actual, expected = (
        values(m.transform(df), "prediction") for m in (model, reference_model)
    )
    assert actual == pytest.approx(expected)


def test_tree_trained_across_blocks_and_tasks_matches_mllib(rows, monkeypatch):
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 301)
    monkeypatch.setattr(binned, "_MOST_BYTES_TO_COLLECT", 20_000)
    tree = Tree(max_depth=7, min_leaf_rows=30)
    with binned.binned(rows, array(FEATURES), "label", n_bins=32, seed=1) as blocks:
        grow_trees(blocks, [tree])
        compute_squared_deviations(blocks, [tree])
    (actual,) = to_mllib_model(
        RandomForestRegressionModel, RandomForestRegressor(), blocks, [tree]
    ).trees
    expected = DecisionTreeRegressor(maxDepth=7, minInstancesPerNode=30).fit(rows)

    assert blocks.n_slices > 1 and actual.numNodes == expected.numNodes
    assert_same_predictions(actual, expected, rows)
    np.testing.assert_allclose(
        *(m.featureImportances.toArray() for m in (actual, expected))
    )
    assert tree.nodes[ROOT].squares / 3000 == pytest.approx(
        np.var(values(rows, "label"))
    )


def test_forest_is_independent_of_memory_budget_and_task_count(
    spark, rows, monkeypatch
):
    def fit(task_megabytes: int):
        settings = ForestSettings(
            2, 0, n_bins=300, max_depth=11, task_megabytes=task_megabytes
        )
        return fit_forest(rows.drop("features"), "id", FEATURES, "label", settings)

    baseline = fit(64)
    monkeypatch.setattr(binned, "_tasks", lambda *_: (2, 1))
    assert_same_predictions(fit(1), baseline, rows.drop("features"))


@pytest.mark.parametrize("label", ["label", "IF(id = 7, 1e20, greatest(label, 2.1))"])
def test_histogram_subtraction_skips_larger_child_and_yields_same_tree(
    rows, monkeypatch, label
):
    direct_tree, subtraction_tree = (
        Tree(max_depth=4, min_leaf_rows=30) for _ in range(2)
    )
    aggregated_nodes = []
    original_route_to = subtraction_tree.route_to
    subtraction_tree.route_to = lambda nodes: aggregated_nodes.extend(
        nodes
    ) or original_route_to(nodes)
    labeled_df = rows.withColumn("label", expr(label))
    with binned.binned(
        labeled_df, array(FEATURES), "label", n_bins=32, seed=1
    ) as blocks:
        grow_trees(blocks, [direct_tree])
        monkeypatch.setattr(growth, "_LEAST_ROWS_TO_KEEP_SUMS", 1)
        grow_trees(blocks, [subtraction_tree])

    assert subtraction_tree.nodes.keys() == direct_tree.nodes.keys()
    for node_id, node in subtraction_tree.nodes.items():
        assert node.count == direct_tree.nodes[node_id].count
        assert node.mean == pytest.approx(direct_tree.nodes[node_id].mean, rel=1e-9)
    if label == "label":
        assert (
            sum(direct_tree.nodes[node_id].count for node_id in aggregated_nodes)
            <= 3000 + 3 * 1500
        )


def grow_trees_locally(
    block: binned.Block, n_bins: int, trees: list[Tree], **options
) -> None:
    """Grow trees on a single block in the current process so tests can instrument training."""

    def aggregate(shapes, dtype, accumulate, finalize) -> dict:
        totals = {key: np.zeros(shape, dtype) for key, shape in shapes.items()}
        for key, total in totals.items():
            accumulate(block, key, total)
        return {key: finalize(key, total) for key, total in totals.items()}

    thresholds = [np.arange(n_bins - 1)] * len(block.bins)
    dataset = SimpleNamespace(
        cuts=thresholds, cuts_without=[], n_rows=len(block.target), add_up=aggregate
    )
    grow_trees(dataset, trees, **options)


def make_random_block(n_features: int, n_bins: int, n_rows: int) -> binned.Block:
    rng = np.random.default_rng(5)
    bins = rng.integers(0, n_bins, (n_features, n_rows), np.uint8)
    return binned.Block(
        (0, 0), bins, np.sqrt(bins, dtype=float).sum(0) + rng.random(n_rows)
    )


def assert_node_stats_match_rows(tree: Tree, block: binned.Block) -> None:
    indices_by_node = {ROOT: np.arange(len(block.target))}
    for node_id, node in sorted(tree.nodes.items()):
        indices = indices_by_node[node_id]
        assert (node.count, node.mean) == (
            len(indices),
            pytest.approx(block.target[indices].mean()),
        )
        if node.split:
            is_left = block.bins[node.split.feature, indices] <= node.split.cut
            indices_by_node[2 * node_id], indices_by_node[2 * node_id + 1] = (
                indices[is_left],
                indices[~is_left],
            )


def test_large_nodes_build_histograms_for_two_features_per_pass(monkeypatch):
    block = make_random_block(5, 16, 20_000)
    tree = Tree(max_depth=5)
    update_sizes = []

    def spy_add_at(histogram, indices, increments) -> None:
        update_sizes.append(len(indices))
        np.add.at(histogram, indices, increments)

    numpy_spy = SimpleNamespace(**{**vars(np), "add": SimpleNamespace(at=spy_add_at)})
    monkeypatch.setattr(growth, "np", numpy_spy)
    grow_trees_locally(block, 16, [tree])

    assert len(update_sizes) == 3 * tree.max_depth
    assert {node.split.feature for node in tree.nodes.values() if node.split} == set(
        range(5)
    )
    assert_node_stats_match_rows(tree, block)


@pytest.mark.parametrize("n_features", range(96, 160, 8))
def test_sibling_nodes_can_be_aggregated_in_separate_scans(monkeypatch, n_features):
    monkeypatch.setattr(growth, "_LEAST_ROWS_TO_KEEP_SUMS", 1)
    block = make_random_block(n_features, 64, 2000)
    tree = Tree(max_depth=8, min_leaf_rows=80)
    grow_trees_locally(block, 64, [tree], task_megabytes=1)
    assert_node_stats_match_rows(tree, block)


def test_finds_split_thresholds_when_all_keys_are_null(spark):
    x = np.arange(15_000.0)
    df = table(spark, key=[None] * len(x), x=x, y=x)
    forest = fit_forest(df, "key", ["x"], "y", ForestSettings(n_trees=1, max_depth=2))
    assert forest.stages[1].totalNumNodes == 7


def test_feature_importance_does_not_rescan_input_per_level(spark, tables):
    assert (
        count_reads_per_row(
            spark, forests.forest_feature_importance, tables, forest=SMALL_FOREST
        )
        < 10
    )


def test_leaf_size_cross_validation_shares_scans_and_matches_mllib(spark, rows):
    folds = Folds("id", "label", n_folds=3, stratified=False)
    trials = []
    with folds.assigned(rows) as folds_df:
        args = folds_df, LeafShareTree(), "leafPermille", [20, 100], folds, "mae"
        assert (
            count_input_records(
                spark, lambda: trials.extend(cross_validate_parameter(*args))
            )
            < 10 * 3000
        )
        for trial, fold in zip(trials, (0, 2)):
            expected = (
                LeafShareTree(trial.value)
                .regressor()
                .fit(folds_df.where(f"fold != {fold}"))
            )
            assert_same_predictions(trial.models[fold], expected, folds_df)


def test_boosting_uses_few_scans_and_matches_mllib(spark, rows):
    estimator = BoostedTrees("id", "label", n_trees=12, max_depth=2)
    models = []
    assert (
        count_input_records(spark, lambda: models.append(estimator.fit(rows)))
        < 10 * 3000
    )
    expected = GBTRegressor(maxIter=12, maxDepth=2).fit(rows)
    assert_same_predictions(models[0], expected, rows)
    np.testing.assert_allclose(
        *(m.featureImportances.toArray() for m in (*models, expected))
    )


def test_wide_forest_combines_partition_histograms_before_shuffle(spark):
    feature_cols = [f"x{i}" for i in range(30)]
    wide_df = spark.range(40_000).select(
        "id", *(rand(i).alias(x) for i, x in enumerate(feature_cols))
    )
    args = (
        wide_df.withColumn("y", expr("x0 + x1 * x2")),
        "id",
        feature_cols,
        "y",
        ForestSettings(8),
    )
    shuffle_bytes = collect_stage_metrics(
        spark, lambda: fit_forest(*args), "shuffleWriteBytes"
    )
    assert sum(shuffle_bytes) < 50 * 2**20


def test_wide_forest_shuffles_bin_indices_instead_of_raw_values(spark):
    feature_cols = [f"x{i}" for i in range(30)]
    wide_df = spark.range(40_000).select(
        "id", *(rand(i).alias(x) for i, x in enumerate(feature_cols))
    )
    args = (
        wide_df.withColumn("y", col("x0")),
        "id",
        feature_cols,
        "y",
        ForestSettings(1, max_depth=1),
    )
    shuffle_bytes = collect_stage_metrics(
        spark, lambda: fit_forest(*args), "shuffleWriteBytes"
    )
    assert max(shuffle_bytes) < 3 * len(feature_cols) * 40_000


@pytest.mark.parametrize("n_bins", [32, 300])
def test_repartitioning_preserves_bin_assignments(rows, monkeypatch, n_bins):
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 301)
    results = []
    for layout in (None, lambda df: df.repartition(3, "id")):
        tree, options = Tree(max_depth=3), {"key": "id", "layout": layout}
        with binned.binned(
            rows, array(FEATURES), "label", n_bins, 1, **options
        ) as blocks:
            grow_trees(blocks, [tree])
        results.append(
            {
                n: (node.count, node.split and node.split[:2])
                for n, node in tree.nodes.items()
            }
        )
    assert results[0] == results[1]


def test_depth_validation_curve_does_not_rescan_input_per_fold_and_level(spark, tables):
    assert (
        count_reads_per_row(spark, validation.validation_curve_tree_depth, tables) < 10
    )


@pytest.mark.parametrize(
    ("label", "metric"),
    [
        ("int(label > 2)", "roc_auc"),
        ("int(few > 1)", "f1"),
        ("IF(id < 999, few % 2, label)", "r2"),
    ],
)
def test_block_scoring_matches_row_level_scoring(rows, monkeypatch, label, metric):
    folds = Folds("id", "label", n_folds=2, stratified=False)
    with folds.assigned(rows.withColumn("label", expr(label))) as folds_df:
        with monkeypatch.context() as patch:
            patch.setattr(binned, "_BLOCK_ROWS", 301)
            patch.setattr(DecisionTreeRegressionModel, "transform", None)
            trials = cross_validate_parameter(
                folds_df, ShareTree(), "maxDepth", [2, 3], folds, metric
            )
        for trial in trials:
            predictions_df = _predict_all_folds(folds_df, trial.models, "label")
            expected = _mean_scores(predictions_df, ["held_out"], [metric])
            assert trial.train_score == pytest.approx(
                expected[metric, False], rel=1e-10
            )
            assert trial.validation_score == pytest.approx(
                expected[metric, True], rel=1e-10
            )


def test_forest_fit_uses_few_scans_and_child_stats_sum_to_parent(spark, tables):
    assert (
        count_reads_per_row(spark, forests.forest_fit, tables, forest=SMALL_FOREST) < 10
    )
    node_rows = forests.forest_fit(
        spark, tables, forest=ForestSettings(2, 0.1)
    ).collect()
    nodes = {(node.tree_no, node.node_no): node for node in node_rows}
    for node in (node for node in node_rows if not node.is_leaf):
        children = [
            nodes[node.tree_no, child_id]
            for child_id in (node.left_child, node.right_child)
        ]
        parent_sum_sq, *child_sums_sq = (
            n.n_samples * (n.impurity + n.prediction**2) for n in (node, *children)
        )
        assert node.n_samples == sum(child.n_samples for child in children)
        assert parent_sum_sq == pytest.approx(sum(child_sums_sq))


def test_salary_model_training_needs_no_extra_scan_for_deeper_trees(spark, tables):
    shallow_reads, deep_reads = (
        count_reads_per_row(
            spark,
            study.train_salary_models,
            tables,
            forest=ForestSettings(2, leaf_fraction),
        )
        for leaf_fraction in (0.4, 0.02)
    )
    assert deep_reads < shallow_reads + 1


def test_holdout_predictions_use_few_scans(spark, tables):
    job = forests.forest_holdout_predictions
    assert count_reads_per_row(spark, job, tables, forest=SMALL_FOREST) < 10


def test_vectorized_forest_predictions_match_mllib_exactly(rows, monkeypatch):
    train_df = rows.drop("features")
    forest = fit_forest(train_df, "id", FEATURES, "label", SMALL_FOREST)
    # Adding 0.5 puts values exactly on the split thresholds between integers.
    unseen_df = train_df.withColumn("few", expr("few + 0.5D"))
    unseen_df = unseen_df.withColumn(
        "smooth", expr("IF(id % 9 = 0, double('inf'), 2) * smooth")
    )
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 301)
    combined_df = train_df.union(unseen_df)
    actual = forest.transform(combined_df)
    expected = PipelineModel(forest.stages).transform(combined_df)

    assert actual.dtypes == expected.dtypes and actual.collect() == expected.collect()
    assert "UDF(" not in get_physical_plan(actual.select("prediction"))
    assert forest.transform(train_df.where("id < 0")).collect() == []


def test_forest_prediction_rejects_null_features(rows):
    train_df = rows.drop("features")
    forest = fit_forest(
        train_df, "id", FEATURES, "label", ForestSettings(n_trees=1, max_depth=1)
    )
    with pytest.raises(PythonException, match="rows with gaps"):
        values(
            forest.transform(train_df.withColumn("few", expr("nullif(few, 2)"))),
            "prediction",
        )


def test_forest_trained_on_single_row_predicts_its_target(spark):
    df = table(spark, x=[1.0], y=[500.0])
    forest = fit_forest(df, "id", ["x"], "y", ForestSettings(n_trees=20))
    assert values(forest.transform(df), "prediction") == [500]


def test_salary_models_fit_with_few_scans_of_prepared_data(spark, tmp_path):
    columns = [*recipes.MODEL_FEATURES, "salary"]
    df = spark.range(5000).select(
        "id", *(rand(i).alias(x) for i, x in enumerate(columns))
    )
    df.write.parquet(str(tmp_path / "prepared"))
    args = (
        spark.read.parquet(str(tmp_path / "prepared")),
        "id",
        5000,
        ForestSettings(2, 0.05),
    )
    assert count_input_records(spark, lambda: study.SalaryModels.fit(*args)) < 5 * 5000

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler

from tabwright import UnfitData
from tabwright.models import metrics
from tabwright.models.forest import ForestSettings, fit_forest
from tabwright.models.importances import importance_table
from tabwright.models.linear import LinearModel, ridge_curve
from tabwright.models.logistic import LogisticModel
from tabwright.models.splits import Holdout, with_folds
from tabwright.models.tree import ShareTree
from tabwright.models.validation import Folds, cross_validate, validation_curve
from tests.support import least_squares, table, to_pandas, values

FEATURES = ["x1", "x2", "noise"]


@pytest.fixture(scope="module")
def signal(spark):
    rng = np.random.default_rng(7)
    x1, x2, noise, error = rng.normal(size=(4, 600))
    y = 3 * x1 - 2 * x2 + 5 + error
    label = (x1 - x2 + rng.logistic(size=600) > 2).astype(int)
    df = table(spark, x1=x1, x2=x2, noise=noise, y=y, label=label)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (15, 3), (90_001, 18_001)]
)
def test_holdout_size_is_exact(spark, n_rows, n_test):
    df = spark.range(n_rows)
    train, test = Holdout.fit(df, "id").split(df)
    assert (train.count(), test.count()) == (n_rows - n_test, n_test)


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_test_mask(df, seed):
        return to_pandas(Holdout.fit(df, "id", seed=seed).transform(df), "id")[
            "is_test"
        ]

    df = spark.range(20_000)
    is_test = get_test_mask(df, 17)
    assert is_test.equals(get_test_mask(df.repartition(7), 17))
    assert (is_test & get_test_mask(df, 18)).mean() == pytest.approx(0.04, abs=0.01)
    assert is_test.rolling(5000).mean().dropna().between(0.17, 0.23).all()


@pytest.mark.parametrize(
    "keys", [[3, 9, 10, 50, 51, 2**62, 2**62 + 1], list("abcdefg")]
)
def test_larger_folds_come_first(spark, keys):
    df = table(spark, key=keys)
    assert values(with_folds(df, "key", 3), "fold") == [0, 0, 0, 1, 1, 2, 2]
    assert values(with_folds(df, "key", 10), "fold") == list(range(7))


def test_stratified_folds_split_each_class_independently(spark):
    df = table(spark, kind=[0, 1, 0, None, 0, 1, 7])
    assert values(with_folds(df, "id", 2, stratify_by="kind"), "fold") == [
        0,
        0,
        0,
        None,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("n_classes", [3, 40])
def test_stratified_folds_handle_skewed_classes(spark, n_classes):
    labels = np.random.default_rng(10).choice(
        [0] * n_classes + list(range(n_classes)), 5000
    )
    actual = to_pandas(
        with_folds(table(spark, kind=labels).repartition(5), "id", 7, "kind"), "id"
    )
    for _, folds in actual.groupby("kind")["fold"]:
        fold_sizes = [len(idx) for idx in np.array_split(folds.index.to_numpy(), 7)]
        np.testing.assert_array_equal(folds, np.repeat(range(7), fold_sizes))


def test_collinear_features_get_minimum_norm_coefficients(spark):
    x = np.arange(50.0)
    df = table(
        spark, x=x, twice=2 * x, constant=[0.1] * 50, y=[math.nan, *(5 * x[1:] + 1)]
    )
    model = LinearModel.fit(df, ["x", "twice", "constant"], "y")
    assert model.coefficients == pytest.approx({"x": 1, "twice": 2, "constant": 0})
    assert (model.intercept, model.n_rows) == pytest.approx((1, 49))


def test_linear_fit_handles_widely_different_feature_scales(spark):
    small, large = np.random.default_rng(8).normal(size=(2, 200)) * [[1e-3], [1e15]]
    df = table(spark, small=small, large=large, y=2e3 * small + 3e-15 * large)
    slopes = LinearModel.fit(df, ["small", "large"], "y").coefficients
    np.testing.assert_allclose(list(slopes.values()), [2e3, 3e-15])


def solve_exact_least_squares(features: np.ndarray, target: np.ndarray) -> list[float]:
    """Solve the normal equations in rational arithmetic and return the slopes and intercept."""
    data = np.vectorize(Fraction)(
        np.column_stack([features, np.ones(len(target)), target])
    )
    system = data[:, :-1].T @ data
    for pivot, row in enumerate(system):
        row /= row[pivot]
        system -= np.outer(system[:, pivot] - (np.arange(len(system)) == pivot), row)
    return list(map(float, system[:, -1]))


@pytest.mark.parametrize("extreme", [1e12, 1e15, 1e17, 9e18, 1e100])
def test_extreme_outlier_does_not_cause_false_collinearity(spark, extreme):
    rng = np.random.default_rng(9)
    x = rng.integers(0, 600, (300, 3)).astype(float)
    y = x @ [1, 3, -2] + rng.normal(size=300)
    x[17, :2] = extreme
    df = table(spark, a=x[:, 0], b=x[:, 1], c=x[:, 2], copy=x[:, 2], y=y)
    a, b, c, intercept = solve_exact_least_squares(x, y)
    for features, expected in (
        (["a", "b", "c"], [c]),
        (["a", "b", "c", "copy"], [c / 2, c / 2]),
    ):
        model = LinearModel.fit(df, features, "y")
        actual = [*model.coefficients.values(), model.intercept]
        assert actual == pytest.approx([a, b, *expected, intercept], rel=1e-9)


@pytest.mark.parametrize(("n_rows", "penalty"), [(1, 0), (2, 0), (600, 0), (600, 250)])
def test_least_squares_matches_numpy(signal, n_rows, penalty):
    df = signal.where(f"id < {n_rows}").drop("features")
    model = LinearModel.fit(df, FEATURES, "y", penalty)
    slopes, intercept = least_squares(
        to_pandas(df)[FEATURES], to_pandas(df)["y"], penalty
    )
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        [*slopes, intercept]
    )


@pytest.mark.parametrize("kind", [LinearModel, LogisticModel])
def test_coefficient_table_is_empty_without_valid_rows(spark, kind):
    assert (
        kind.fit(table(spark, x=[None]), ["x"], "id").coefficient_table(spark).count()
        == 0
    )


def test_logistic_regression_matches_mllib(signal):
    model = LogisticModel.fit(signal, FEATURES, "label")
    expected = LogisticRegression(tol=1e-12).fit(signal)
    assert list(model.coefficients.values()) == pytest.approx(
        list(expected.coefficients), abs=1e-5
    )
    assert model.log_loss == pytest.approx(expected.summary.objectiveHistory[-1])


def test_logistic_regression_converges_with_extreme_outlier(spark, signal):
    df = signal.select("id", "x1", "label")
    with_outlier = df.union(table(spark, x1=[1e9], label=[1]))
    expected = LogisticModel.fit(df, ["x1"], "label").coefficients
    assert LogisticModel.fit(
        with_outlier, ["x1"], "label"
    ).coefficients == pytest.approx(expected)


def test_logistic_regression_handles_perfect_separation(spark):
    df = table(
        spark, x=[1, 2, 3, 4], copy=[1, 2, 3, 4], constant=[7] * 4, label=[0, 0, 1, 1]
    )
    model = LogisticModel.fit(df.coalesce(1), ["x", "copy", "constant"], "label")
    assert (
        values(model.transform(df), "prediction") == [0, 0, 1, 1]
        and model.log_loss < 1e-8
    )


def test_logistic_fit_raises_when_not_converged(signal):
    with pytest.raises(UnfitData, match="not settled after 2 scans"):
        LogisticModel.fit(signal, FEATURES, "label", most_scans=2)


def test_forest_learns_signal_regardless_of_partitioning(spark, signal):
    train, test = Holdout.fit(signal, "id").split(signal.drop("features"))
    settings = ForestSettings(n_trees=10)
    forest = fit_forest(train, "id", FEATURES, "y", settings)
    repartitioned_forest = fit_forest(
        train.repartition(5), "id", FEATURES, "y", settings
    )

    importances = importance_table(spark, forest).collect()
    assert [row.feature for row in importances] == FEATURES
    assert (
        importance_table(spark, repartitioned_forest, top=2).collect()
        == importances[:2]
    )
    assert (
        metrics.regression_scores(forest.transform(test), "y", "prediction").first().r2
        > 0.8
    )


def test_large_forest_grows_to_min_leaf_size_regardless_of_parallelism(
    spark, monkeypatch
):
    x = np.random.default_rng(11).normal(size=(3, 12_000))
    df = table(spark, a=x[0], b=x[1], y=x[0] * x[1] + x[2])
    settings = ForestSettings(n_trees=3)

    def fit(parallelism: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return fit_forest(df.repartition(parallelism), "id", ["a", "b"], "y", settings)

    forest_2_cores, forest_16_cores = fit(2), fit(16)
    expected = values(forest_16_cores.transform(df), "prediction")
    assert values(forest_2_cores.transform(df), "prediction") == pytest.approx(expected)
    for tree in forest_2_cores.stages[1].trees:
        assert tree.depth > 8 and 200 < tree.numNodes // 2 < 1 / settings.min_leaf_share


@pytest.mark.parametrize("boosted", [False, True])
def test_importances_resolve_feature_names_for_standalone_and_pipeline_models(
    spark, signal, boosted
):
    def rank_features(*args, **kwargs) -> list[str]:
        return [
            row.feature for row in importance_table(spark, *args, **kwargs).collect()
        ]

    df = signal.drop("features")
    estimator = (
        GBTClassifier(maxIter=2) if boosted else DecisionTreeClassifier()
    ).setMaxDepth(3)
    pair_assembler = VectorAssembler(inputCols=FEATURES[:2], outputCol="pair")
    assembler = VectorAssembler(inputCols=["pair", "noise"], outputCol="features")
    pipeline = Pipeline(
        stages=[pair_assembler, Pipeline(stages=[assembler, estimator])]
    ).fit(df)
    model = pipeline.stages[1].stages[1]
    assert (
        rank_features(model, features=FEATURES)[2]
        == rank_features(pipeline, features=df)[2]
        == "noise"
    )
    assert sorted(rank_features(model, top=2)) == ["x0", "x1"]
    with pytest.raises(TypeError, match="no tree model"):
        rank_features(pair_assembler)


def test_pruned_tree_matches_tree_trained_to_same_depth(signal):
    tree = ShareTree(seed=1)
    param_maps = [{tree.maxDepth: depth} for depth in (1, 3, 6)]
    for i, model in tree.fitMultiple(signal, param_maps):
        expected = values(
            tree.fit(signal, param_maps[i]).transform(signal), "prediction"
        )
        assert values(model.transform(signal), "prediction") == pytest.approx(expected)
        assert len(set(expected)) > 1


def test_classification_metrics_use_one_as_positive_label(spark):
    df = table(
        spark,
        truth=[1, 1, 0, 0, 0, 2, 1],
        call=[1, 0, 0, 0, 0, 1, None],
        score=[0.9, 0.4, 0.4, 0.2, 0.1, 0.5, math.nan],
    )
    scores = metrics.classification_scores(df, "truth", "call").first()
    assert scores == pytest.approx((1, 0, 1, 3, 0.8, 1, 0.5, 2 / 3))
    for auc_fn in (metrics.area_under_roc, metrics.estimate_area_under_roc):
        assert auc_fn(df, "truth", "score").first() == pytest.approx((2, 3, 11 / 12))
        assert auc_fn(df.where("truth = 1"), "truth", "score").collect() == [
            (2, 0, None)
        ]
        assert auc_fn(df.where("false"), "truth", "score").collect() == [(0, 0, None)]


@pytest.mark.parametrize("offset", [0, 1e9])
def test_exact_and_approximate_auc_match_pairwise_comparison(spark, offset):
    rng = np.random.default_rng(9)
    y_true = rng.integers(0, 2, 2000)
    score = offset + np.round(rng.normal(y_true, 1), 2)
    expected = (np.sign(score[y_true == 1, None] - score[y_true == 0]).mean() + 1) / 2
    df = table(spark, truth=y_true, score=score)
    assert metrics.area_under_roc(df, "truth", "score").first().auc == pytest.approx(
        expected
    )
    estimate = metrics.estimate_area_under_roc(df, "truth", "score").first().auc
    assert estimate == pytest.approx(expected, abs=0.001)


@pytest.mark.parametrize(
    ("actual", "predicted", "r2"),
    [
        ([], [], None),
        ([1.0], [2.0], None),
        ([0.1] * 9, [0.1] * 9, 1),
        ([0.1] * 9, [0.2] * 9, 0),
    ],
)
def test_r2_and_fit_line_with_zero_variance(spark, actual, predicted, r2):
    df = table(spark, actual=actual, predicted=predicted)
    assert metrics.regression_scores(df, "actual", "predicted").first().r2 == r2
    assert metrics.fit_line(df, "actual", "predicted").first() == (
        len(actual),
        None,
        None,
    )


def test_batched_fold_fitting_matches_mllib_per_fold_fitting(signal):
    folds = Folds("id", "label", n_folds=3)
    actual = cross_validate(
        signal, LogisticModel.estimator(features=FEATURES, label="label"), folds
    )
    expected = cross_validate(signal, LogisticRegression(tol=1e-10), folds)
    assert dict(actual.collect()) == pytest.approx(dict(expected.collect()))


def test_single_pass_ridge_curve_matches_generic_validation_curve(signal):
    x = to_pandas(signal.select("x1"))["x1"]
    df = signal.selectExpr("id", "y", f"x1 / {x.std(ddof=0)}D AS x")
    ridge = LinearModel.estimator(features=["x"], target="y")
    folds = Folds("id", "y", n_folds=3, stratified=False)
    expected = validation_curve(df, ridge, "penalty", [1.0, 500.0], folds, metric="r2")
    actual = ridge_curve(with_folds(df, "id", 3), 3, ["x"], "y", [1.0, 500.0])
    np.testing.assert_allclose(to_pandas(actual), to_pandas(expected.drop("n_rows")))


def test_validation_curve_shows_required_depth_and_skips_unlabeled_rows(spark):
    df = table(spark, x=[0, 1, 2] * 20 + [1] * 5, label=[0, 1, 0] * 20 + [None] * 5)
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    curve = validation_curve(
        df, ShareTree(), "maxDepth", [1, 2], Folds("id", "label", 2)
    )
    assert curve.collect() == [(1, 60, 0.75, 0.75), (2, 60, 1, 1)]


@pytest.mark.parametrize("labels", [[0] * 9 + [1] * 2, [0] * 11])
def test_cross_validate_rejects_class_with_fewer_rows_than_folds(spark, labels):
    with pytest.raises(UnfitData, match="at least 3 rows"):
        cross_validate(
            table(spark, label=labels), LogisticRegression(), Folds("id", "label", 3)
        )


def test_fit_folds_rejects_fewer_rows_than_folds(spark):
    with pytest.raises(UnfitData, match="too few rows"):
        LinearModel.fit_folds(
            with_folds(table(spark, x=[1, 2]), "id", 3), 3, ["x"], "id"
        )

"""Test model jobs that cannot be expressed in SQL against pandas and NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes

from tabwright.models.linear import LinearModel
from tabwright.operators.steps import Chain
from tabwright.plans import forests, linear_models, study, validation
from tabwright.sources import tables as schema
from tabwright.sources.outputs import OutputFolder
from tests.support import (
    predict_least_squares,
    least_squares,
    preprocess_in_pandas,
    read_published_table,
    read_pandas,
    to_pandas,
)

COUNTS = list(schema.COUNT_COLUMNS)


def read_complete_seasons(data_dir: str, *required_cols: str) -> pd.DataFrame:
    seasons = (
        read_pandas(data_dir, "player_seasons").set_index("record_id").sort_index()
    )
    return seasons.dropna(subset=list(required_cols))


def read_labeled_all_star_seasons(data_dir: str) -> pd.DataFrame:
    return read_complete_seasons(data_dir, *COUNTS).query("all_star in (0, 1)")


def blocks(pdf: pd.DataFrame) -> list[pd.Index]:
    return [
        pdf.index[positions] for positions in np.array_split(np.arange(len(pdf)), 10)
    ]


def r2(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return (scores.rank() @ labels - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def predict_logistic_probabilities(
    train: pd.DataFrame, test: pd.DataFrame
) -> pd.Series:
    def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        return (pdf[COUNTS] / train[COUNTS].std()).assign(intercept=1)

    x = build_design_matrix(train).to_numpy()
    weights = np.zeros(len(COUNTS) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ (train["all_star"] - p)
        )
    return 1 / (1 + np.exp(-build_design_matrix(test) @ weights))


@pytest.mark.parametrize(
    ("job", "name", "features"),
    [
        (linear_models.linear_fit, "player_seasons", COUNTS),
        (
            linear_models.linear_fit_collinear,
            "batting_splits",
            list(schema.SPLIT_COUNT_COLUMNS),
        ),
    ],
)
def test_linear_coefficients(spark, any_tables, job, name, features):
    pdf = read_pandas(any_tables, name).dropna(subset=[*features, "salary"])
    slopes, intercept = least_squares(pdf[features], pdf["salary"])
    actual = to_pandas(job(spark, any_tables), "term").loc[[*features, "intercept"]]
    np.testing.assert_allclose(
        actual["coefficient"], [*slopes, intercept], rtol=1e-6, atol=1e-9
    )
    assert set(actual["n_rows"]) == {len(pdf)}


def test_linear_fit_with_categorical_features(spark, any_tables, tmp_path):
    pdf = read_complete_seasons(any_tables, "salary")
    rare_encoded = pdf[list(schema.CATEGORICAL_COLUMNS)].apply(
        lambda column: column.mask(
            column.map(column.value_counts()) * 100 < len(pdf), "Rare"
        )
    )
    indicators = pd.get_dummies(rare_encoded, drop_first=True, dtype=float)
    features = pdf[COUNTS].fillna(pdf[COUNTS].mean()).join(indicators)

    result = linear_models.linear_fit_encoded(spark, any_tables, str(tmp_path))
    actual = to_pandas(result, "record_id")
    expected = predict_least_squares(features, pdf["salary"], features)
    np.testing.assert_allclose(actual["fitted_salary"], expected, atol=1e-6)
    terms = to_pandas(read_published_table(spark, tmp_path, "coefficients"))["term"]
    assert terms.tolist() == [*features, "intercept"]


def test_linear_holdout_fits_on_training_rows_only(spark, any_tables, tmp_path):
    result = linear_models.linear_holdout_predictions(spark, any_tables, str(tmp_path))
    actual = to_pandas(result, "record_id")
    pdf = read_complete_seasons(any_tables, *COUNTS, "salary")
    train = pdf[~actual["is_test"]]
    test = actual[actual["is_test"]]
    assert len(test) == math.ceil(len(pdf) / 5)
    expected = predict_least_squares(train[COUNTS], train["salary"], pdf)
    np.testing.assert_allclose(actual["prediction"], expected, atol=1e-6)

    scores, fit_line = (
        read_published_table(spark, tmp_path, name).first()
        for name in ("scores", "fit_line")
    )
    assert scores.r2 == pytest.approx(r2(test["salary"], test["prediction"]))
    assert fit_line[1:] == pytest.approx(
        np.polyfit(test["salary"], test["prediction"], 1)
    )


def test_new_seasons_are_scored_with_pipeline_fitted_on_history(spark, any_tables):
    history = read_complete_seasons(any_tables, "salary")
    updates = read_pandas(any_tables, "season_updates").groupby("update_id").first()
    features, target = preprocess_in_pandas(history, history)
    expected = predict_least_squares(
        features, target, preprocess_in_pandas(history, updates)[0]
    )
    actual = to_pandas(linear_models.score_new_seasons(spark, any_tables), "update_id")
    np.testing.assert_allclose(actual["predicted_salary"], expected, rtol=1e-6)
    np.testing.assert_array_equal(actual["record_id"], updates["record_id"])


def test_all_star_model_matches_maximum_likelihood_estimate(spark, tables):
    pdf = read_labeled_all_star_seasons(tables)
    actual = to_pandas(linear_models.all_star_classifier_fit(spark, tables), "term")
    probabilities = 1 / (
        1 + np.exp(-pdf[COUNTS].assign(intercept=1) @ actual["coefficient"])
    )
    np.testing.assert_allclose(
        probabilities, predict_logistic_probabilities(pdf, pdf), atol=1e-8
    )
    log_loss = -np.log(
        probabilities.where(pdf["all_star"] == 1, 1 - probabilities)
    ).mean()
    np.testing.assert_allclose(
        actual[["n_rows", "log_loss"]], [[len(pdf), log_loss]] * 17
    )


def test_all_star_model_converges_with_extreme_counts(spark, odd_tables):
    pdf = read_labeled_all_star_seasons(odd_tables)
    design = pdf[COUNTS].assign(intercept=1)
    actual = to_pandas(linear_models.all_star_classifier_fit(spark, odd_tables), "term")
    residuals = (
        np.exp(-np.logaddexp(0, -design @ actual["coefficient"])) - pdf["all_star"]
    )
    np.testing.assert_allclose(
        residuals @ design / (residuals.abs() @ design.abs()), 0, atol=1e-6
    )


def test_train_test_split_publishes_disjoint_tables(spark, odd_tables, tmp_path):
    actual = to_pandas(
        validation.train_test_split(spark, odd_tables, str(tmp_path)), "record_id"
    )
    assert (
        set(actual["n_test"])
        == {actual["is_test"].sum()}
        == {math.ceil(len(actual) / 5)}
    )
    for name, mask in (("train", ~actual["is_test"]), ("test", actual["is_test"])):
        published = to_pandas(read_published_table(spark, tmp_path, name), "record_id")
        assert published.index.equals(actual.index[mask])


def test_classifier_cross_validation(spark, tables):
    pdf = read_labeled_all_star_seasons(tables)
    scores = []
    for class_indices in zip(
        *(blocks(class_pdf) for _, class_pdf in pdf.groupby("all_star"))
    ):
        test = pdf.loc[np.concatenate(class_indices)]
        y_prob = predict_logistic_probabilities(pdf.drop(test.index), test)
        y_true = test["all_star"]
        y_pred = y_prob > 0.5
        true_positives = y_true @ y_pred
        scores.append(
            {
                "accuracy": (y_true == y_pred).mean(),
                "precision": true_positives / max(1, y_pred.sum()),
                "recall": true_positives / y_true.sum(),
                "f1": 2 * true_positives / (y_true.sum() + y_pred.sum()),
                "roc_auc": auc(y_true, y_prob),
            }
        )
    actual = dict(validation.cross_validate_classifier(spark, tables).collect())
    assert actual == pytest.approx(pd.DataFrame(scores).mean().to_dict())


def test_linear_cross_validation(spark, any_tables):
    pdf = read_complete_seasons(any_tables, *COUNTS, "salary")
    actual = to_pandas(validation.cross_validate_linear(spark, any_tables), "fold")
    for fold, test_idx in enumerate(blocks(pdf)):
        train = pdf.drop(test_idx)
        test = pdf.loc[test_idx]
        predicted = predict_least_squares(train[COUNTS], train["salary"], test)
        error = test["salary"] - predicted
        scores = [
            (error**2).mean() ** 0.5,
            error.abs().mean(),
            r2(test["salary"], predicted),
        ]
        np.testing.assert_allclose(actual.loc[fold], [len(train), len(test), *scores])


def test_ridge_curve(spark, any_tables):
    pdf = read_complete_seasons(any_tables, *COUNTS, "salary")
    x = (pdf[COUNTS] - pdf[COUNTS].mean()) / pdf[COUNTS].std(ddof=0)
    y = pdf["salary"]
    actual = to_pandas(validation.validation_curve_ridge(spark, any_tables), "alpha")
    assert actual.index.tolist() == [1, 10, 100, 1000, 10_000, 100_000]
    for alpha, mean_scores in actual.iterrows():
        scores = []
        for test_idx in blocks(pdf):
            slopes, intercept = least_squares(x.drop(test_idx), y.drop(test_idx), alpha)
            y_pred = x @ slopes + intercept
            scores.append(
                [
                    r2(y.drop(test_idx), y_pred.drop(test_idx)),
                    r2(y[test_idx], y_pred[test_idx]),
                ]
            )
        np.testing.assert_allclose(mean_scores, np.mean(scores, axis=0))


def test_deeper_trees_fit_better_and_match_best_single_feature_auc(
    spark, larger_tables
):
    pdf = read_labeled_all_star_seasons(larger_tables)
    curve = to_pandas(
        validation.validation_curve_tree_depth(spark, larger_tables), "max_depth"
    )
    assert curve["n_rows"].to_dict() == dict.fromkeys([1, 2, 4, 8], len(pdf))
    assert curve["train_auc"].is_monotonic_increasing
    assert curve.loc[8, "train_auc"] > curve.loc[8, "validation_auc"]
    best_feature_auc = max(auc(pdf["all_star"], pdf[name]) for name in COUNTS)
    assert curve["validation_auc"].max() >= best_feature_auc - 0.03


def test_validation_curve_accepts_custom_classifier_param_and_metric(spark, tables):
    options = NaiveBayes(modelType="gaussian"), "modelType", ["gaussian"], "accuracy"
    curve = validation.validation_curve_tree_depth(spark, tables, *options, n_folds=2)
    assert curve.columns == [
        "model_type",
        "n_rows",
        "train_accuracy",
        "validation_accuracy",
    ]
    assert curve.first().validation_accuracy > 0.5


def test_tuning_selects_lowest_mae_and_refit_beats_least_squares(
    spark, larger_tables, tmp_path
):
    result = validation.tune_salary_model(spark, larger_tables, str(tmp_path))
    actual = to_pandas(result, "record_id")
    pdf = read_complete_seasons(larger_tables, *COUNTS, "salary")
    best = actual[actual["is_best"]]
    train = pdf[best["fold"].notna()]
    test = pdf[best["fold"].isna()]
    assert (len(actual), len(test)) == (3 * len(pdf), math.ceil(len(pdf) / 5))
    assert [set(best["fold"][idx]) for idx in blocks(train)] == [
        {fold} for fold in range(10)
    ]

    actual["error"] = (actual["salary"] - actual["prediction"]).abs()
    cv_mae = actual.pivot_table("error", "fold", "leaf_permille").mean()
    np.testing.assert_allclose(
        actual["validation_mae"], cv_mae[actual["leaf_permille"]]
    )
    assert set(best["leaf_permille"]) == {cv_mae.idxmin()}
    assert (
        actual["prediction"].isna() == (actual["fold"].isna() & ~actual["is_best"])
    ).all()

    curve, scores = (
        to_pandas(read_published_table(spark, tmp_path, name))
        for name in ("curve", "scores")
    )
    linear_error = (
        predict_least_squares(train[COUNTS], train["salary"], test) - test["salary"]
    )
    assert (
        list(curve["value"]) == [1, 10, 100]
        and curve["train_score"].is_monotonic_increasing
    )
    assert scores["mae"][0] == pytest.approx(actual["error"][test.index].mean())
    assert scores["mae"][0] <= linear_error.abs().mean()


def test_single_and_boosted_trees_report_named_importances_for_all_features(
    spark, odd_tables
):
    actual = to_pandas(
        forests.tree_model_importances(spark, odd_tables), ["model", "place"]
    )
    pdf = read_complete_seasons(odd_tables, "salary")
    cat_cols = ("league", "division", "new_league")
    indicators = [
        f"{col}_{value}"
        for col in cat_cols
        for value in sorted(set(pdf[col].dropna()))[1:]
    ]
    for model, features in (("tree", COUNTS), ("boosted", COUNTS + indicators)):
        importance = actual.loc[model].set_index("feature")["importance"]
        assert (
            sorted(importance.index) == sorted(features)
            and importance.is_monotonic_decreasing
        )
        assert (
            importance.sum() == pytest.approx(1) and importance[COUNTS[:13]].sum() > 0.7
        )


def test_exported_nodes_reproduce_saved_forest_predictions(spark, odd_tables, tmp_path):
    node_rows = forests.forest_fit(spark, odd_tables, str(tmp_path)).collect()
    nodes = {(node.tree_no, node.node_no): node for node in node_rows}
    forest = PipelineModel.load(
        OutputFolder(spark, str(tmp_path)).latest().path_of("forest")
    )

    def predict_tree(tree_no: int, row) -> float:
        node = nodes[tree_no, 0]
        while not node.is_leaf:
            goes_left = row[node.feature] <= node.threshold
            node = nodes[tree_no, node.left_child if goes_left else node.right_child]
        return node.prediction

    sample_df = spark.createDataFrame(
        read_complete_seasons(odd_tables, *COUNTS)[COUNTS].head(20)
    )
    for row in forest.transform(sample_df).collect():
        assert row.prediction == pytest.approx(
            np.mean([predict_tree(i, row) for i in range(100)])
        )


def test_forest_beats_least_squares_on_holdout_set(spark, larger_tables, tmp_path):
    result = forests.forest_holdout_predictions(spark, larger_tables, str(tmp_path))
    actual = to_pandas(result, "record_id")
    pdf = read_complete_seasons(larger_tables, *COUNTS, "salary")
    train = pdf[~actual["is_test"]]
    test = pdf[actual["is_test"]]
    assert (
        actual["prediction"].between(train["salary"].min(), train["salary"].max()).all()
    )

    error = (actual["prediction"] - actual["salary"])[test.index]
    linear_error = (
        predict_least_squares(train[COUNTS], train["salary"], test) - test["salary"]
    )
    assert error.abs().mean() < linear_error.abs().mean()
    assert read_published_table(spark, tmp_path, "scores").first().mse == pytest.approx(
        (error**2).mean()
    )


def test_career_features_have_higher_importance_than_fielding_features(spark, tables):
    actual = to_pandas(forests.forest_feature_importance(spark, tables), "feature")
    importance = actual["importance"]
    assert (len(actual), importance.sum()) == pytest.approx((19, 1))
    assert actual.sort_values("place")["importance"].is_monotonic_decreasing
    assert importance.filter(regex="^c_|years_played").sum() > 0.5
    assert importance[["put_outs", "assists", "errors"]].sum() < 0.15


def test_importance_identifies_informative_feature_and_ignores_invalid_rows(
    spark, tmp_path
):
    seasons = pd.DataFrame({"record_id": range(60), **dict.fromkeys(COUNTS, 1)}).astype(
        "Int64"
    )
    seasons["rbi"] = seasons["record_id"]
    seasons["salary"] = 10.0 * np.arange(60)
    seasons.loc[0, ["at_bat", "salary"]] = 0, 1e9
    seasons.loc[1, ["hits", "salary"]] = None, 1e9
    seasons.loc[2, ["runs", "salary"]] = 99, np.inf
    seasons.to_parquet(tmp_path / "player_seasons.parquet")

    top_feature, *others = forests.forest_feature_importance(
        spark, str(tmp_path)
    ).collect()
    assert top_feature == ("rbi", 1, 1)
    assert {row.importance for row in others} == {0}
    assert others == sorted(others)


def test_salary_correlated_feature_ranks_first(spark, any_tables):
    top = to_pandas(forests.top_features(spark, any_tables), "place")
    assert top.index.tolist() == list(range(1, 21))
    assert (top.loc[1, "feature"], top["feature"].nunique()) == ("bonus", 20)
    assert top["importance"].sum() < 1


def test_salary_models_fit_on_training_rows_and_reload(spark, odd_tables, tmp_path):
    actual = to_pandas(
        study.train_salary_models(spark, odd_tables, str(tmp_path)), "record_id"
    )
    pdf = read_complete_seasons(odd_tables, "salary")
    is_train = ~actual["is_test"]
    features, target = preprocess_in_pandas(pdf[is_train], pdf)
    expected_linear = predict_least_squares(
        features[is_train], target[is_train], features
    )
    assert actual["is_test"].sum() == math.ceil(len(pdf) / 5)
    np.testing.assert_allclose(actual[["salary", "target"]].T, [pdf["salary"], target])
    np.testing.assert_allclose(actual["linear_prediction"], expected_linear, rtol=1e-6)

    published = OutputFolder(spark, str(tmp_path)).latest()
    scored_df = schema.read_table(spark, odd_tables, "player_seasons")
    for stage_cls, name in (
        (Chain, "preparation"),
        (LinearModel, "linear"),
        (PipelineModel, "forest"),
    ):
        scored_df = stage_cls.load(published.path_of(name)).transform(scored_df)
    prediction_cols = ["linear_prediction", "forest_prediction"]
    rescored = to_pandas(scored_df.select("record_id", *prediction_cols), "record_id")
    np.testing.assert_allclose(rescored.loc[actual.index], actual[prediction_cols])
    row_counts = [
        published.read(name).count()
        for name in ("scores", "coefficients", "importances")
    ]
    assert row_counts == [2, 20, 19]

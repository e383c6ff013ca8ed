"""Random forest salary regression and feature importances for tree-based models."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.models.boosting import BoostedTrees
from tabwright.models.forest import ForestSettings, fit_forest, laid_out, node_table
from tabwright.models.importances import importance_table
from tabwright.models.metrics import regression_scores
from tabwright.models.splits import Holdout
from tabwright.models.tree import ShareTree
from tabwright.operators.encoding import OneHotEncoder
from tabwright.operators.missing import MeanImputer
from tabwright.operators.projection import FeatureAssembler
from tabwright.plans import recipes, samples
from tabwright.session import run_concurrently
from tabwright.sources.outputs import publish
from tabwright.sources.tables import COUNT_COLUMNS, get_measure_columns, read_table


def forest_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest to predict salary from the count columns and return its tree nodes.

    Uses 100 trees by default. Publishes the model as ``forest``.
    """
    model = fit_forest(
        samples.salary_rows(spark, data_dir),
        "record_id",
        COUNT_COLUMNS,
        "salary",
        forest,
    )
    with publish(spark, output_dir) as output:
        model.save(output.path_of("forest"))
    return node_table(spark, output.path_of("forest"), COUNT_COLUMNS)


def forest_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest on an 80/20 train/test split and predict salaries for both sets.

    Publishes the ``predictions`` and the test set ``scores``.
    """
    df = samples.salary_rows(spark, data_dir)
    holdout = Holdout.fit(df, "record_id")
    flagged_df, (train_df, _) = holdout.transform(df), holdout.split(df)
    model = fit_forest(
        train_df, "record_id", COUNT_COLUMNS, "salary", forest, n_rows=holdout.n_train
    )
    scored_df = model.transform(flagged_df).select(
        "record_id", "salary", "is_test", "prediction"
    )
    with publish(spark, output_dir) as output:
        predictions = output.write("predictions", scored_df)
        output.write(
            "scores",
            regression_scores(predictions.filter("is_test"), "salary", "prediction"),
        )
    return predictions


def forest_feature_importance(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute random forest feature importances for the count columns and derived features."""
    batters = samples.salary_rows(spark, data_dir).filter("at_bat != 0")
    derived_df = recipes.build_derived_feature_chain().transform(batters)
    train_df = (
        recipes.build_tier_estimator(allow_empty_bins=True)
        .fit(derived_df)
        .transform(derived_df)
    )
    model = fit_forest(train_df, "record_id", recipes.MODEL_FEATURES, "salary", forest)
    return importance_table(spark, model)


def top_features(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    top_n: int = 20,
) -> DataFrame:
    """Return the ``top_n`` measures in the splits table by random forest importance for salary."""
    df = samples.drop_missing_salaries(read_table(spark, data_dir, "batting_splits"))
    imputer = MeanImputer.fit(df, get_measure_columns(df.drop("salary")))
    features = [name for name, mean in imputer.means.items() if mean is not None]
    model = fit_forest(imputer.transform(df), "record_id", features, "salary", forest)
    return importance_table(spark, model, top_n).select(
        "place", "feature", "importance"
    )


def tree_model_importances(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Rank feature importances for an all-star decision tree and a boosted-tree salary model."""

    def compute_tree_importances() -> DataFrame:
        df = laid_out(
            samples.load_all_star_dataset(spark, data_dir), "record_id", "all_star"
        )
        assembled_df = FeatureAssembler(list(COUNT_COLUMNS)).transform(df)
        tree = ShareTree(labelCol="all_star", maxDepth=4, seed=42).fit(assembled_df)
        return importance_table(spark, tree, top_n, COUNT_COLUMNS)

    def compute_gbt_importances() -> DataFrame:
        league_columns = ["league", "division", "new_league"]
        df = samples.drop_missing_salaries(
            read_table(spark, data_dir, "player_seasons")
        )
        df = df.select("record_id", "salary", *COUNT_COLUMNS, *league_columns)
        imputer = MeanImputer.fit(df, COUNT_COLUMNS, require_values=True)
        encoder = OneHotEncoder.fit(df, league_columns)
        feature_names = [
            *COUNT_COLUMNS,
            *(indicator.name for indicator in encoder.indicators),
        ]
        steps = [
            imputer,
            encoder,
            FeatureAssembler(
                [*COUNT_COLUMNS, *encoder.indicator_columns(df)], feature_names
            ),
        ]
        gbt = BoostedTrees(
            "record_id", "salary", n_trees=100, max_depth=3, rate=0.1, seed=42
        )
        model = Pipeline(stages=[*steps, gbt]).fit(df)
        return importance_table(spark, model, top_n)

    tree_df, gbt_df = run_concurrently(
        spark, compute_tree_importances, compute_gbt_importances
    )
    importances = tree_df.select(lit("tree").alias("model"), "*")
    return importances.union(gbt_df.select(lit("boosted"), "*"))

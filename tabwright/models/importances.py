"""Feature importances for fitted tree models."""

from collections.abc import Iterator, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.frames import create_small_table
from tabwright.operators.projection import FeatureAssembler


def importance_table(
    spark: SparkSession,
    model: Transformer,
    top: int | None = None,
    features: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Return normalized impurity-based feature importances, ordered by rank (``place``).

    Args:
        spark: The session used to create the DataFrame.
        model: A tree, forest or boosted classifier or regressor, standalone or anywhere in a
            pipeline. If a pipeline contains several, the last is used.
        top: Return only this many top features, whose importances may sum to less than 1.
        features: The feature names, or a model input DataFrame to infer them from schema metadata.
            Defaults to the input columns of the pipeline's assembler, falling back to ``x0``, ...
    """
    stages = list(_flatten_stages(model))
    trees = next(
        (s for s in reversed(stages) if hasattr(type(s), "featureImportances")), None
    )
    if trees is None:
        raise TypeError(f"{type(model).__name__} is no tree model and holds none")
    scores = trees.featureImportances.toArray().tolist()

    if isinstance(features, DataFrame):
        names = _names_from_metadata(
            model.transform(features), trees.getFeaturesCol(), len(scores)
        )
    else:
        names = features or _names_from_assembler(
            stages, trees.getFeaturesCol(), len(scores)
        )
    ranked = sorted(
        zip(names, scores, strict=True), key=lambda pair: (-pair[1], pair[0])
    )[:top]
    rows = [(name, score, rank) for rank, (name, score) in enumerate(ranked, start=1)]
    return create_small_table(
        spark, rows, "feature string, importance double, place int"
    )


def _flatten_stages(model: Transformer) -> Iterator[Transformer]:
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            yield from _flatten_stages(stage)
    else:
        yield model


def _names_from_assembler(
    stages: Sequence[Transformer], vector_col: str, size: int
) -> list[str]:
    for stage in stages:
        if isinstance(stage, FeatureAssembler) and stage.output == vector_col:
            return stage.names or stage.columns
        is_source = (
            isinstance(stage, VectorAssembler) and stage.getOutputCol() == vector_col
        )
        if is_source and len(stage.getInputCols()) == size:
            return stage.getInputCols()
    return [f"x{i}" for i in range(size)]


def _names_from_metadata(
    transformed_df: DataFrame, vector_col: str, size: int
) -> list[str]:
    attrs_by_type = (
        transformed_df.schema[vector_col].metadata.get("ml_attr", {}).get("attrs", {})
    )
    names = {
        attr["idx"]: attr.get("name")
        for attrs in attrs_by_type.values()
        for attr in attrs
    }
    return [names.get(i) or f"x{i}" for i in range(size)]

"""Evaluation metrics for regression, binary classification and ranking.

Each metric skips rows that are missing its inputs. ``by`` lists the grouping columns; without it
the result always has exactly one row. ``weight`` names a frequency weight column, i.e. the number
of identical rows that each row represents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, to_json

from tabwright.functions import sql
from tabwright.functions.frames import column, create_small_table
from tabwright.operators.ordering import sum_preceding
from tabwright.operators.ranks import range_bucket_expr

_RUN_COLUMNS = ("n_positive", "n_negative", "_won")


def regression_aggregates(actual: str, predicted: str) -> list[Column]:
    """Build ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` (null for a constant target)."""
    error = f"({sql.finite(actual)} - {sql.finite(predicted)})"
    target = f"IF({error} IS NULL, NULL, {sql.as_double(actual)})"
    mse = f"avg({error} * {error})"
    return [
        expr(f"count({error}) AS n_rows"),
        expr(f"{mse} AS mse"),
        expr(f"sqrt({mse}) AS rmse"),
        expr(f"avg(abs({error})) AS mae"),
        expr(
            f"IF({sql.varies(target)}, 1 - try_divide({mse}, var_pop({target})), NULL) AS r2"
        ),
    ]


def regression_scores(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    finite_r2: bool = True,
) -> DataFrame:
    """Compute regression metrics.

    With ``finite_r2``, a target that is constant over two or more rows gets an R2 of 1 if the
    predictions are exact and 0 otherwise.
    """
    scores = df.groupBy(*map(column, by)).agg(*regression_aggregates(actual, predicted))
    if not finite_r2:
        return scores
    return scores.withColumn(
        "r2", expr("coalesce(r2, IF(n_rows > 1, double(mse = 0), NULL))")
    )


def fit_line(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Fit predicted on actual by least squares. A slope below 1 indicates shrinkage to the mean."""
    pairs = df.selectExpr(
        f"{sql.finite(actual)} AS x", f"{sql.finite(predicted)} AS y"
    ).dropna()
    return pairs.selectExpr(
        "count(*) AS n_rows",
        f"IF({sql.varies('x')}, regr_slope(y, x), NULL) AS slope",
        f"IF({sql.varies('x')}, regr_intercept(y, x), NULL) AS intercept",
    )


def classification_aggregates(
    truth: str, predicted: str, weight: str | None = None
) -> list[Column]:
    """Build confusion counts, accuracy, and class 1 precision, recall and F1 (0 if undefined)."""
    tp, fp, fn, tn = (
        _count_if(
            f"{sql.quote(truth)} = {y_true} AND {sql.quote(predicted)} = {y_pred}",
            weight,
        )
        for y_true, y_pred in ((1, 1), (0, 1), (1, 0), (0, 0))
    )
    counts = {"tp": tp, "fp": fp, "fn": fn, "tn": tn}
    ratios = {
        "accuracy": (f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}"),
        "precision": (tp, f"{tp} + {fp}"),
        "recall": (tp, f"{tp} + {fn}"),
        "f1": (f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
    return [expr(count).alias(name) for name, count in counts.items()] + [
        expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)").alias(name)
        for name, (numerator, denominator) in ratios.items()
    ]


def classification_scores(
    df: DataFrame,
    truth: str,
    predicted: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute classification metrics for 0/1 predictions."""
    return df.groupBy(*map(column, by)).agg(
        *classification_aggregates(truth, predicted, weight)
    )


def area_under_roc(
    df: DataFrame,
    truth: str,
    score: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ``auc``: the fraction of concordant positive-negative pairs (ties count half).

    Pairs are never materialized. Each sorted run of scores is reduced to its class counts and its
    concordant pair count. Runs are then merged, first across the distinct scores in each range
    partition and then across partitions, so even the largest group is spread over multiple tasks.
    """
    by_score = df.groupBy(*map(column, by), expr(sql.finite(score)).alias("_score"))
    counts = by_score.agg(*_class_counts(truth, score, weight))
    keys = [column(name) for name in by]
    sorted_df = counts.repartitionByRange(*keys, "_score").sortWithinPartitions(
        *keys, "_score"
    )
    neg_before = sum_preceding(
        col("n_negative"), Window.partitionBy(*keys).orderBy("_score")
    )
    runs = _aggregate_sorted_partitions(sorted_df, by).withColumn("_beaten", neg_before)
    n_pairs = "double(sum(n_positive)) * sum(n_negative)"
    return runs.groupBy(*keys).agg(
        expr("coalesce(sum(n_positive), 0) AS n_positive"),
        expr("coalesce(sum(n_negative), 0) AS n_negative"),
        expr(f"try_divide(sum(_won + double(n_positive) * _beaten), {n_pairs}) AS auc"),
    )


def estimate_area_under_roc(
    df: DataFrame, truth: str, score: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate ROC AUC within ``tolerance`` from class counts in a bounded number of score buckets.

    Pairs within a bucket are treated as ties. If the resulting error could exceed the tolerance,
    the exact AUC is computed for only the buckets with the most pairs.
    """
    bucketed_df = df.where(sql.is_finite(score)).withColumn(
        "_cell", range_bucket_expr(score)
    )
    is_mixed = expr(sql.varies(sql.quote(score))).alias("is_mixed")
    counts = bucketed_df.groupBy("_cell").agg(
        F.min(column(score)).alias("low"), is_mixed, *_class_counts(truth, score)
    )
    buckets = counts.toArrow().to_pandas().set_index("_cell").sort_values("low")
    positives = buckets["n_positive"].astype(float)
    negatives = buckets["n_negative"].astype(float)
    n_pairs = positives.sum() * negatives.sum()
    bucket_pairs = positives * negatives

    bucket_auc = pd.Series(0.5, index=buckets.index)
    error_bound = (bucket_pairs[buckets["is_mixed"]] / 2).sort_values().cumsum()
    if to_refine := [
        (bucket,) for bucket in error_bound.index[error_bound > tolerance * n_pairs]
    ]:
        keys = broadcast(create_small_table(df.sparkSession, to_refine, "_cell bigint"))
        exact_df = area_under_roc(
            bucketed_df.join(keys, "_cell"), truth, score, by=["_cell"]
        )
        bucket_auc.update(dict(exact_df.select("_cell", "auc").collect()))

    concordant = (
        positives @ (negatives.cumsum() - negatives) + bucket_pairs @ bucket_auc
    )
    row = (
        int(positives.sum()),
        int(negatives.sum()),
        float(concordant / n_pairs) if n_pairs else None,
    )
    return create_small_table(
        df.sparkSession, [row], "n_positive bigint, n_negative bigint, auc double"
    )


def _count_if(condition: str, weight: str | None) -> str:
    if weight is None:
        return f"count_if({condition})"
    return f"coalesce(sum(IF({condition}, {sql.quote(weight)}, 0)), 0)"


def _class_counts(truth: str, score: str, weight: str | None = None) -> list[Column]:
    has_score = sql.is_finite(score)
    return [
        expr(_count_if(f"{sql.quote(truth)} = {value} AND {has_score}", weight)).alias(
            name
        )
        for name, value in (("n_positive", 1), ("n_negative", 0))
    ]


def _aggregate_sorted_partitions(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each sorted partition to one row per group, without a shuffle."""

    def merge_runs(runs: pa.Table) -> pa.Table:
        """Merge runs by group. A run's positives outrank the negatives in earlier runs."""
        group_ids = (
            runs["_group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        positives, negatives, concordant = (
            runs[name].to_numpy() for name in _RUN_COLUMNS
        )
        neg_before = negatives.cumsum() - negatives
        concordant = concordant + positives * (
            neg_before - neg_before[starts][group_ids]
        ).astype(float)
        merged = runs.drop_columns(list(_RUN_COLUMNS)).take(starts)
        for name, values in zip(_RUN_COLUMNS, (positives, negatives, concordant)):
            merged = merged.append_column(
                runs.field(name), [np.add.reduceat(values, starts)]
            )
        return merged

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = merge_runs(pa.Table.from_batches([*pending, batch]))
            yield from merged[:-1].to_batches()
            pending = merged[-1:].to_batches()
        yield from pending

    initial_runs = counts.select(
        *map(column, by),
        to_json(struct(lit(0), *map(column, by))).alias("_group"),
        *("_score", "n_positive", "n_negative"),
        expr("0.5D * n_positive * n_negative AS _won"),
    )
    return initial_runs.mapInArrow(reduce_partition, initial_runs.schema)

"""Category frequencies and target statistics by group.

Null keys are excluded from the groups, but their rows still count in every ratio's denominator.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr

from tabwright.functions import sql
from tabwright.functions.frames import (
    column,
    stack,
    stack_labels,
    stack_numbers,
    text_at,
)
from tabwright.operators.ordering import RangeSlices
from tabwright.session import checkpoint_to_parquet


def compute_category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's ``n_rows``, percentage and frequency rank (``place``) in its column.

    Ranking is range-partitioned, so it scales to any cardinality. Ties are broken by value.
    """
    counts = checkpoint_to_parquet(
        stack_labels(df, columns).groupBy("_index", "_value").count()
    )
    totals = counts.groupBy("_index").agg(count("_value"), F.sum("count")).collect()
    n_categories = {index: n_values for index, n_values, _ in totals}
    n_rows = max((n_total for _, _, n_total in totals), default=1)
    offsets = accumulate(
        (n_categories.get(index, 0) for index in range(len(columns))), initial=0
    )

    sort_keys = [-col("count"), col("_value")]
    ranked = RangeSlices(
        counts.filter("_value IS NOT NULL"), sort_keys, ["_index"]
    ).numbered("_place")
    return ranked.select(
        text_at(columns).alias("column_name"),
        col("_value").alias("category"),
        col("count").alias("n_rows"),
        (100 * col("count") / n_rows).alias("pct"),
        expr(f"int(_place - {sql.array(map(str, offsets))}[_index] + 1) AS place"),
    )


def compute_category_target_stats(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return ``n_rows``, ``ratio`` and target mean per category, and ``n_categories`` per column."""
    category_stats = checkpoint_to_parquet(
        stack_labels(df, columns, keep=[target])
        .groupBy("_index", "_value")
        .agg(count("*").alias("n_rows"), _target_mean_expr(target))
    )
    column_totals = category_stats.groupBy("_index").agg(
        count("_value").alias("n_categories"), F.sum("n_rows").alias("n_all")
    )
    return (
        category_stats.filter("_value IS NOT NULL")
        .join(broadcast(column_totals), "_index")
        .select(
            text_at(columns).alias("column_name"),
            col("_value").alias("category"),
            "n_categories",
            "n_rows",
            expr("n_rows / n_all AS ratio"),
            column(f"{target}_mean"),
        )
    )


def compute_target_mean_by_key(df: DataFrame, key: str, target: str) -> DataFrame:
    """Return ``n_rows``, ``n_targets`` and the target mean, grouped by a key of any type."""
    return (
        df.groupBy(expr(sql.present(df.schema[key])).alias(key))
        .agg(
            count("*").alias("n_rows"),
            expr(f"count_if({sql.is_finite(target)}) AS n_targets"),
            _target_mean_expr(target),
        )
        .filter(column(key).isNotNull())
    )


def compute_target_mean_by_value(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return the target mean per value of each numeric column, with values in a common type."""
    return (
        stack(
            df, map(sql.quote, columns) if columns else ["bigint(NULL)"], keep=[target]
        )
        .filter(sql.is_finite("_value"))
        .groupBy("_index", "_value")
        .agg(_target_mean_expr(target))
        .select(
            text_at(columns).alias("column_name"),
            col("_value").alias("column_value"),
            column(f"{target}_mean"),
        )
    )


def compute_feature_means_by_target(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return the mean of each numeric column, grouped by target value."""
    return (
        stack_numbers(df, columns, keep=[target])
        .filter(f"{sql.present(df.schema[target])} IS NOT NULL")
        .groupBy(column(target), "_index")
        .agg(avg("_value").alias("feature_mean"))
        .select(column(target), text_at(columns).alias("column_name"), "feature_mean")
    )


def _target_mean_expr(target: str) -> Column:
    return avg(expr(sql.finite(target))).alias(f"{target}_mean")

"""Deduplicate and upsert a change feed of full-row updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from tabwright.functions.frames import column, select


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Map-side partial aggregation means that even a skewed key shuffles only one row per task.
    """
    row = struct(*map(column, df.columns))
    sort_key = struct(*map(column, order_by))
    return (
        df.groupBy(column(key))
        .agg(max_by(row, sort_key).alias("_last"))
        .select("_last.*")
    )


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Replace or insert full rows. ``updates_df`` must have one row per key and may add columns."""
    unchanged_df = target_df.join(select(updates_df, [key]), key, "left_anti")
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

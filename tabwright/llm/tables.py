"""Materialize intermediate tables and join narrow results back to wide rows."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from tabwright.functions import sql
from tabwright.functions.frames import column
from tabwright.session import checkpoint_to_parquet, unless_set

# A hash table of this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

_WRITE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes default to zstd Parquet and clean up their shuffle files."""
    return unless_set(spark, _WRITE_SETTINGS)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    with low_disk_usage(df.sparkSession):
        return checkpoint_to_parquet(df)


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how="inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join keys, which may be skewed.

    Spark cannot split a skewed join directly after an aggregation, so the aggregate is materialized
    first. Its size grows with the input, so a sort-merge join is always used.
    """
    return df.join(materialize(agg_df).hint("merge"), on, how)


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        column(key).alias("doc_id"), column(text).cast("string").alias("text")
    )


def semi_join_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return rows whose key is in ``ids``, a one-column DataFrame that should be cheap to count."""
    return _filter_by_ids(df, key, ids, "left_semi")


def anti_join_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_ids`` excludes, including those with a null key."""
    return _filter_by_ids(df, key, ids, "left_anti")


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash rows evenly into buckets by ``keys``, so assignment is stable across task retries."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")


def explode_buckets(n_buckets: int | Column) -> Column:
    """Replicate each row once per bucket id."""
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _filter_by_ids(df: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """Filter by joining to ``ids``, broadcast if small enough to avoid shuffling wide rows."""
    lookup_df = ids.toDF("listed")
    if lookup_df.count() <= MAX_BROADCAST_IDS:
        lookup_df = broadcast(lookup_df)
    join_condition = col(f"rows.{sql.quote(key)}") == col("ids.listed")
    return df.alias("rows").join(lookup_df.alias("ids"), join_condition, how)

"""Table profiling: shape, data types, missing values, distinct counts, moments and quantiles."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, posexplode, spark_partition_id
from pyspark.sql.types import AtomicType, DecimalType, IntegralType, LongType

from tabwright.functions import sql
from tabwright.functions.frames import (
    create_small_table,
    stack,
    text_at,
    pad_stacked_indices,
)
from tabwright.operators.projection import get_numeric_columns
from tabwright.operators.quantiles import ColumnSummaries, ColumnSummary, summarize
from tabwright.session import run_concurrently, get_reducer_count

# Quantile probabilities for ``describe``, the table profile and the numeric summary, respectively.
QUARTILES = (0.25, 0.5, 0.75)
OVERVIEW_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
SUMMARY_QUANTILES = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def column_info(df: DataFrame) -> DataFrame:
    """Report each column's position, type and missing count, plus the table shape, in one scan."""
    non_null_counts = sql.array(f"count({sql.present(field)})" for field in df.schema)
    counts_df = df.selectExpr("count(*) AS n_rows", f"{non_null_counts} AS _present")
    return counts_df.selectExpr(
        "n_rows", "posexplode(_present) AS (_index, n_non_null)"
    ).select(
        text_at(df.columns).alias("column_name"),
        expr("_index + 1 AS column_no"),
        text_at(data_type for _, data_type in df.dtypes).alias("data_type"),
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        expr("n_rows - n_non_null AS n_null"),
        "n_non_null",
    )


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count as ``n_distinct``.

    Columns of the same type are stacked, so each shuffled row holds one value in its native type.
    Multiple ``count_distinct`` aggregates would pad each row with a field for every other column.
    """
    fields_by_type = defaultdict(list)
    for field in (df.schema[name] for name in columns):
        is_integral = isinstance(field.dataType, IntegralType)
        fields_by_type[LongType() if is_integral else field.dataType].append(field)

    counts = create_small_table(
        df.sparkSession, [(name, 0) for name in columns], "column_name string, n bigint"
    ).coalesce(1)
    for fields in fields_by_type.values():
        values = (
            stack(df, map(sql.present, fields)).filter("_value IS NOT NULL").distinct()
        )
        counts = counts.union(
            values.select(text_at(field.name for field in fields), lit(1))
        )
    return counts.groupBy("column_name").agg(F.sum("n").alias("n_distinct"))


def distinct_by_column(
    df: DataFrame, columns: Sequence[str], summaries: ColumnSummaries
) -> dict[str, int]:
    """Return exact distinct counts, scanning only columns with no exact count in ``summaries``."""

    def has_exact_count(name: str) -> bool:
        summary = summaries.get(name)
        if summary is None or summary.n_distinct is None:
            return False
        # Summaries use doubles, so high-precision decimals and large integers can collide.
        in_safe_range = not summary.n or max(-summary.low, summary.high) < 2**53
        return in_safe_range and not isinstance(df.schema[name].dataType, DecimalType)

    counts = {
        name: summaries[name].n_distinct for name in columns if has_exact_count(name)
    }
    columns_to_scan = [name for name in columns if name not in counts]
    return counts | dict(count_distinct(df, columns_to_scan).collect())


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision: int = 15
) -> DataFrame:
    """Compute each column's exact ``n_values`` and distinct count ``estimate`` in one scan.

    A HyperLogLog sketch with ``2 ** precision`` registers has a standard error of
    ``1.04 / sqrt(2 ** precision)``, 0.6% by default. A few dozen values are counted individually.
    """
    values = [sql.present(df.schema[name]) for name in columns]
    hashes = df.selectExpr(
        *(
            f"IF({value} IS NULL, NULL, xxhash64({value})) AS h{i}"
            for i, value in enumerate(values)
        )
    )
    aggs = sql.array(
        f"struct(count({name}) AS n, hll_sketch_agg({name}, {precision}) AS sketch)"
        for name in hashes.columns
    )
    # Sketches are large, so merge them in two stages to avoid a single-task bottleneck.
    salt = spark_partition_id() % get_reducer_count(df.sparkSession)
    sketches = (
        hashes.withColumn("merger", salt).groupBy("merger").agg(expr(aggs).alias("all"))
    )
    stacked_df = sketches.select(posexplode("all").alias("_index", "_value"))
    return (
        pad_stacked_indices(stacked_df, len(columns))
        .groupBy(text_at(columns).alias("column_name"))
        .agg(
            expr("coalesce(sum(_value.n), 0) AS n_values"),
            expr("hll_sketch_estimate(hll_union_agg(_value.sketch, true)) AS estimate"),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Report count, mean, sample stddev, min, max and exact quantiles for each numeric column."""
    return build_summary_table(
        df.sparkSession, summarize(df, columns, probabilities), probabilities
    )


def build_summary_table(
    spark: SparkSession, summaries: ColumnSummaries, probabilities: Sequence[float]
) -> DataFrame:
    """Build the ``describe`` table from precomputed summaries."""
    return create_small_table(
        spark,
        [
            (name, stats.n, *_get_stats_values(stats, probabilities))
            for name, stats in summaries.items()
        ],
        f"column_name string, n_values bigint, {_build_stats_schema(probabilities)}",
    )


def build_percentile_table(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per column and percentile ``pct``, with ``n_values`` and ``quantile``."""
    summaries = summarize(df, columns, [pct / 100 for pct in percentiles], rank_error)
    rows = [
        (name, pct, summary.n, summary.quantiles[pct / 100])
        for name, summary in summaries.items()
        for pct in percentiles
    ]
    return create_small_table(
        df.sparkSession,
        rows,
        "column_name string, pct int, n_values bigint, quantile double",
    )


def profile(df: DataFrame, measure_columns: Sequence[str] | None = None) -> DataFrame:
    """Profile a table, returning one row of metadata and statistics per column.

    Distinct counts are skipped for nested columns. Moments and quantiles are computed only for
    ``measure_columns``, which defaults to all numeric columns.
    """
    measure_columns = (
        get_numeric_columns(df) if measure_columns is None else measure_columns
    )
    summaries = summarize(df, measure_columns, OVERVIEW_QUANTILES)
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    other_fields = [field for field in df.schema if field.name not in summaries]
    counts = df.selectExpr(
        "count(*)", *(f"count({sql.present(field)})" for field in other_fields)
    )
    n_distinct, (n_rows, *non_null_counts) = run_concurrently(
        df.sparkSession,
        partial(distinct_by_column, df, atomic_columns, summaries),
        counts.first,
    )
    for field, n in zip(other_fields, non_null_counts):
        summaries[field.name] = ColumnSummary(
            n, None, dict.fromkeys(OVERVIEW_QUANTILES)
        )

    def build_row(column_no: int, name: str, data_type: str) -> tuple:
        summary = summaries[name]
        metadata = (
            name,
            column_no,
            data_type,
            n_rows,
            n_rows - summary.n,
            n_distinct.get(name),
        )
        return *metadata, *_get_stats_values(summary, OVERVIEW_QUANTILES)

    return create_small_table(
        df.sparkSession,
        [
            build_row(column_no, *column)
            for column_no, column in enumerate(df.dtypes, start=1)
        ],
        "column_name string, column_no int, data_type string, n_rows bigint, n_null bigint, "
        f"n_distinct bigint, {_build_stats_schema(OVERVIEW_QUANTILES)}",
    )


def _build_stats_schema(probabilities: Sequence[float]) -> str:
    names = [
        "mean",
        "std",
        "min_value",
        *(f"p{100 * p:g}" for p in probabilities),
        "max_value",
    ]
    return ", ".join(f"{sql.quote(name)} double" for name in names)


def _get_stats_values(
    summary: ColumnSummary, probabilities: Sequence[float]
) -> list[float | None]:
    quantiles = (summary.quantiles[p] for p in probabilities)
    return [summary.mean, summary.sample_std, summary.low, *quantiles, summary.high]

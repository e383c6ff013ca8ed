"""Summary tables for histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tabwright.functions import sql
from tabwright.functions.frames import (
    number_at,
    stack_numbers,
    text_at,
    pad_stacked_indices,
)
from tabwright.operators.outliers import QUARTILE_RULE, OutlierLimits
from tabwright.operators.profile import QUARTILES
from tabwright.operators.quantiles import ColumnSummaries, compute_quantiles, summarize


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int = 20,
    summaries: ColumnSummaries | None = None,
) -> DataFrame:
    """Count each column's values in equal-width bins between its minimum and maximum.

    Bins are left-closed, the last also includes the maximum, and empty bins are kept. A constant
    column uses a range of +/- 0.5, or falls in the middle bin if its value is too large to
    represent that range. A column without values produces no rows. Pass precomputed ``summaries``
    to skip the min/max scan.
    """
    summaries = summaries or summarize(df, columns)
    non_empty = {name: summaries[name] for name in columns if summaries[name].n}
    bounds = [
        (
            (stats.low, stats.high)
            if stats.low < stats.high
            else (stats.low - 0.5, stats.high + 0.5)
        )
        for stats in non_empty.values()
    ]
    start = number_at(low for low, _ in bounds)
    span = number_at(high - low for low, high in bounds)

    raw_bin = floor(try_divide((col("_value") - start) * n_bins, span))
    bin_no = least(coalesce(raw_bin, lit(n_bins // 2)), lit(n_bins - 1)).cast("int")
    values = stack_numbers(df, list(non_empty)).filter("_value IS NOT NULL")
    all_bins = df.sparkSession.range(
        0, len(non_empty) * n_bins, numPartitions=1
    ).selectExpr(f"int(id DIV {n_bins})", f"int(id % {n_bins})", "0")
    return (
        values.select("_index", bin_no.alias("bin_no"), lit(1).alias("n"))
        .union(all_bins)
        .groupBy("_index", "bin_no")
        .agg(F.sum("n").alias("n_rows"))
        .select(
            text_at(non_empty).alias("column_name"),
            "bin_no",
            (start + col("bin_no") * span / n_bins).alias("bin_low"),
            (start + (col("bin_no") + 1) * span / n_bins).alias("bin_high"),
            "n_rows",
        )
    )


def compute_log_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Compute histograms of ``ln(1 + x)`` for skewed columns. Values <= -1 are excluded."""
    log_df = df.selectExpr(
        *(f"log1p({sql.finite(name)}) AS {sql.quote(name)}" for name in columns)
    )
    return histograms(log_df, columns, n_bins)


def box_plots(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    summaries: ColumnSummaries | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return box plot statistics per column, and the outliers with their ``keep`` columns.

    A whisker ends at the furthest value within 1.5 * IQR of the box, and never inside the box.
    Pass ``summaries`` that include the quartiles to avoid recomputing them.
    """
    if summaries:
        quartiles = {name: summaries[name].quantiles for name in columns}
    else:
        quartiles = compute_quantiles(df, columns, QUARTILES)
    limits = OutlierLimits.of(quartiles, QUARTILE_RULE)
    q1, q2, q3 = (number_at(quartiles[name][p] for name in columns) for p in QUARTILES)
    lower, upper = limits.stacked_limits()
    value = col("_value")
    box_stats = (
        pad_stacked_indices(stack_numbers(df, columns), len(columns))
        .groupBy("_index")
        .agg(
            F.min(when(value >= lower, value)).alias("least"),
            F.max(when(value <= upper, value)).alias("greatest"),
            count_if(value < lower).alias("n_below"),
            count_if(value > upper).alias("n_above"),
        )
        .select(
            text_at(columns).alias("column_name"),
            q1.alias("q1"),
            q2.alias("q2"),
            q3.alias("q3"),
            least("least", q1).alias("low_whisker"),
            greatest("greatest", q3).alias("high_whisker"),
            "n_below",
            "n_above",
        )
    )
    return box_stats, limits.outlying_values(df, keep).drop("low_limit", "up_limit")

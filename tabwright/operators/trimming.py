"""Iterative outlier removal, where each step computes its bounds on the remaining rows.

Intermediate results are never materialized. The remaining rows are expressed as a single filter on
the input, so the query plan does not get deeper with each step.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabwright.functions import sql
from tabwright.functions.frames import create_small_table, with_expressions
from tabwright.operators.outliers import (
    DEFAULT_RULE,
    QUARTILE_RULE,
    OutlierBounds,
    OutlierRule,
)
from tabwright.operators.quantiles import compute_quantiles
from tabwright.operators.ranks import RankedColumns

_LOG_SCHEMA = (
    "step_no int, column_name string, low_limit double, up_limit double, "
    "n_removed bigint, n_left bigint"
)


class TrimResult(NamedTuple):
    """The retained rows and a ``log`` with the bounds and row counts of each step."""

    survivors: DataFrame
    log: DataFrame


def trim_sequentially(
    df: DataFrame, columns: Sequence[str], rule: OutlierRule = DEFAULT_RULE
) -> TrimResult:
    """Remove outliers column by column, in the given order.

    Each step only slightly shifts the bounds of later steps, so all steps are fitted in one pass,
    each on the rows within the current estimates of the earlier bounds. Steps up to and including
    the first one whose bounds changed are then exact, and the rest are refitted. This typically
    converges in a few passes and takes at most one pass per column.
    """
    bounds = dict.fromkeys(columns, OutlierBounds(None, None))
    n_converged = 0
    while n_converged < len(columns):
        pending = columns[n_converged:]
        mask_exprs = {
            name: f"IF(_removed_at >= {step}, {sql.quote(name)}, NULL)"
            for step, name in enumerate(pending, start=n_converged)
        }
        masked_df = with_expressions(_with_removal_step(df, bounds), mask_exprs)
        quantiles = compute_quantiles(masked_df, pending, rule.probabilities)
        new_bounds = {name: rule.limits(quantiles[name]) for name in pending}
        changed_indices = (
            i for i, name in enumerate(pending) if new_bounds[name] != bounds[name]
        )
        n_converged += next(changed_indices, len(pending)) + 1
        bounds |= new_bounds

    flagged_df = _with_removal_step(df, bounds)
    n_removed = Counter(dict(flagged_df.groupBy("_removed_at").count().collect()))
    log, n_remaining = [], n_removed.total()
    for step, name in enumerate(columns):
        n_remaining -= n_removed[step]
        log.append((step + 1, name, *bounds[name], n_removed[step], n_remaining))
    trimmed_df = flagged_df.filter(col("_removed_at") == len(columns)).drop(
        "_removed_at"
    )
    return TrimResult(trimmed_df, create_small_table(df.sparkSession, log, _LOG_SCHEMA))


def _with_removal_step(df: DataFrame, bounds: Mapping[str, OutlierBounds]) -> DataFrame:
    """Add ``_removed_at``: the first step (0-based) to reject the row, else the number of steps."""
    cases = (
        f"WHEN {bounds[name].outside(name)} THEN {step}"
        for step, name in enumerate(bounds)
    )
    return df.withColumn(
        "_removed_at", expr(f"CASE {' '.join(cases)} ELSE {len(bounds)} END")
    )


def trim_until_stable(
    df: DataFrame, column: str, rule: OutlierRule = QUARTILE_RULE
) -> TrimResult:
    """Repeatedly remove outliers from one column until an iteration finds none.

    The remaining values are always a contiguous range in sort order, so the column is ranked once.
    """
    ranked = RankedColumns(df, [column])
    ranks = range(ranked.count(column))
    n_missing = df.count() - len(ranks)
    bounds = OutlierBounds(-math.inf, math.inf)
    log = []
    while True:
        n_before = len(ranks)
        step_bounds = rule.limits(
            ranked.quantiles(rule.probabilities, among=ranks)[column]
        )
        if ranks:
            bounds = OutlierBounds(
                max(bounds.low, step_bounds.low), min(bounds.up, step_bounds.up)
            )
            ranks = ranked.ranks_between(column, *bounds)
        log.append(
            (
                len(log) + 1,
                column,
                *step_bounds,
                n_before - len(ranks),
                n_missing + len(ranks),
            )
        )
        if len(ranks) == n_before:
            trimmed_df = df.filter(f"{bounds.outside(column)} IS NOT TRUE")
            return TrimResult(
                trimmed_df, create_small_table(df.sparkSession, log, _LOG_SCHEMA)
            )

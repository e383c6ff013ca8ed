"""Quantile-based outlier detection, filtering, capping and reporting.

A value is an outlier only if it is strictly outside its bounds. Missing values are never outliers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.frames import (
    column,
    number_at,
    create_small_table,
    stack_numbers,
    text_at,
    with_expressions,
)
from tabwright.operators.quantiles import (
    Quantiles,
    compute_quantiles,
    count_values_with_group_quantiles,
)
from tabwright.operators.steps import Step

Number = TypeVar("Number", float, Column)


class OutlierBounds(NamedTuple):
    """Inclusive bounds for non-outlier values; both are None for a column with no values."""

    low: float | None
    up: float | None

    def cut_into(self, quantiles: Quantiles) -> bool:
        """Return whether a column has outliers, based on its min and max (quantiles 0 and 1)."""
        return self.low is not None and (
            quantiles[0] < self.low or quantiles[1] > self.up
        )

    def outside(self, name: str) -> str:
        """Build a SQL predicate that matches the column's outliers and allows pushdown."""
        value = sql.as_double(name)
        lower = sql.number(self.low)
        upper = sql.number(self.up)
        return f"(({value} < {lower} OR {value} > {upper}) AND {sql.is_finite(name)})"


@dataclass(frozen=True)
class OutlierRule:
    """Derives bounds by extending a quantile range by ``reach`` times its width on each side.

    The default range, from the median to the 95th percentile, tolerates right-skewed data such as
    salaries and counts. If set, ``floor`` is the minimum allowed lower bound.
    """

    lower_quantile: float = 0.5
    upper_quantile: float = 0.95
    floor: float | None = None
    reach: float = 1.5

    @property
    def probabilities(self) -> tuple[float, float]:
        return self.lower_quantile, self.upper_quantile

    def widen(self, lower: Number, upper: Number) -> tuple[Number, Number]:
        """Compute bounds from two quantile values, without applying the floor."""
        margin = self.reach * (upper - lower)
        return lower - margin, upper + margin

    def limits(self, quantiles: Quantiles) -> OutlierBounds:
        """Compute a column's outlier bounds from its quantiles."""
        q_lower, q_upper = (quantiles[p] for p in self.probabilities)
        if q_lower is None:
            return OutlierBounds(None, None)
        lower, upper = self.widen(q_lower, q_upper)
        return OutlierBounds(
            lower if self.floor is None else max(lower, self.floor), upper
        )


DEFAULT_RULE = OutlierRule()
NARROW_RULE = OutlierRule(0.72, 0.83)
QUARTILE_RULE = OutlierRule(0.25, 0.75)
NON_NEGATIVE_QUARTILE_RULE = OutlierRule(0.25, 0.75, floor=0.0)


@dataclass
class OutlierLimits(Step):
    """Fitted outlier bounds per column. As a pipeline step, it clips outliers to those bounds."""

    limits: dict[str, OutlierBounds]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.limits = {
            name: OutlierBounds(*bounds) for name, bounds in self.limits.items()
        }
        for name, (low, up) in self.limits.items():
            if low is not None and low > up:
                raise UnfitData(
                    f"the lower limit of {name}, {low}, lies above the upper one, {up}"
                )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        rule: OutlierRule = DEFAULT_RULE,
        rank_error: float = 0.0,
    ) -> Self:
        """Fit bounds for all columns at once. They are exact unless ``rank_error`` is nonzero."""
        return cls.of(
            compute_quantiles(df, columns, rule.probabilities, rank_error), rule
        )

    @classmethod
    def of(
        cls, quantiles: Mapping[str, Quantiles], rule: OutlierRule = DEFAULT_RULE
    ) -> Self:
        """Build per-column bounds from precomputed quantiles."""
        return cls(
            {
                name: rule.limits(col_quantiles)
                for name, col_quantiles in quantiles.items()
            }
        )

    def is_outlier(self) -> Column:
        """Return a non-null boolean column that flags rows with an outlier in any fitted column."""
        return expr(f"({self._any_outside()}) IS TRUE")

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return rows with at least one outlier."""
        return df.filter(self._any_outside())

    def without_outliers(self, df: DataFrame) -> DataFrame:
        """Return rows with no outliers, including those with missing values."""
        return df.filter(~self.is_outlier())

    def outlying_values(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per outlier with the ``keep`` columns, column name, value and bounds."""
        lower, upper = self.stacked_limits()
        stacked_df = stack_numbers(df, list(self.limits), keep).select(
            *map(column, keep),
            text_at(self.limits).alias("column_name"),
            col("_value").alias("observed"),
            lower.alias("low_limit"),
            upper.alias("up_limit"),
        )
        return stacked_df.filter("observed < low_limit OR observed > up_limit")

    def stacked_limits(self) -> tuple[Column, Column]:
        """Return lower and upper bound expressions for the fitted columns, stacked in order."""
        bounds = self.limits.values()
        return number_at(lower for lower, _ in bounds), number_at(
            upper for _, upper in bounds
        )

    def _any_outside(self) -> str:
        return (
            " OR ".join(bounds.outside(name) for name, bounds in self.limits.items())
            or "false"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        clip_exprs = {
            name: sql.clip(name, *bounds) for name, bounds in self.limits.items()
        }
        return with_expressions(df, clip_exprs)


def build_limits_report(
    df: DataFrame, columns: Sequence[str], rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Report each column's bounds and ``has_outliers``, using min and max to avoid another scan."""
    rows = []
    for name, quantiles in compute_quantiles(
        df, columns, [0, *rule.probabilities, 1]
    ).items():
        bounds = rule.limits(quantiles)
        rows.append((name, *bounds, bounds.cut_into(quantiles)))
    schema = (
        "column_name string, low_limit double, up_limit double, has_outliers boolean"
    )
    return create_small_table(df.sparkSession, rows, schema)


def count_outliers(
    df: DataFrame, name: str, presets: Mapping[str, OutlierBounds]
) -> DataFrame:
    """Count a column's values below and above the bounds of each preset."""
    value = expr(sql.finite(name))

    def build_counts(preset: str, bounds: OutlierBounds) -> Column:
        lower, upper = (expr(sql.number(bound)) for bound in bounds)
        return struct(
            lit(preset).alias("preset"),
            lower.alias("low_limit"),
            upper.alias("up_limit"),
            count_if(value < lower).alias("n_below"),
            count_if(value > upper).alias("n_above"),
        )

    preset_counts = array(
        *(build_counts(preset, bounds) for preset, bounds in presets.items())
    )
    return df.agg(preset_counts.alias("tallies")).select(inline("tallies"))


def compare_rules(
    df: DataFrame, name: str, rules: Mapping[str, OutlierRule]
) -> DataFrame:
    """Report each rule's bounds and outlier counts for one column."""
    probabilities = [p for rule in rules.values() for p in rule.probabilities]
    quantiles = compute_quantiles(df, [name], probabilities)[name]
    return count_outliers(
        df, name, {key: rule.limits(quantiles) for key, rule in rules.items()}
    )


def with_preview_flag(
    df: DataFrame, key: str, show_all_up_to: int = 10, preview_size: int = 5
) -> DataFrame:
    """Add ``in_preview``: true for all rows of a small table, else for the first few by ``key``."""
    first_keys = df.select(column(key)).orderBy(column(key)).take(show_all_up_to + 1)
    if len(first_keys) <= show_all_up_to:
        return df.withColumn("in_preview", lit(True))
    return df.withColumn("in_preview", column(key) <= first_keys[preview_size - 1][0])


def summarize_outliers_by_group(
    df: DataFrame, group_by: Sequence[str], name: str, rule: OutlierRule = QUARTILE_RULE
) -> DataFrame:
    """Compute a column's outlier bounds, ``n_outliers`` and ``capped_mean`` for each group."""
    quantiles = {"_lower": rule.lower_quantile, "_upper": rule.upper_quantile}
    lower, upper = rule.widen(col("_lower"), col("_upper"))
    if rule.floor is not None:
        lower = when(lower < rule.floor, rule.floor).otherwise(lower)
    value, n = column(name), col("n")
    return (
        count_values_with_group_quantiles(df, group_by, name, quantiles)
        .groupBy(*map(column, group_by))
        .agg(
            F.sum(n).alias("n_values"),
            F.max(lower).alias("low_limit"),
            F.max(upper).alias("up_limit"),
            F.sum(when((value < lower) | (value > upper), n).otherwise(0)).alias(
                "n_outliers"
            ),
            try_divide(F.sum(n * least(greatest(value, lower), upper)), F.sum(n)).alias(
                "capped_mean"
            ),
        )
    )

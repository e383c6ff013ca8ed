"""Detect, flag and impute missing values."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.frames import (
    column,
    create_small_table,
    stack,
    text_at,
    with_expressions,
)
from tabwright.operators.profile import column_info
from tabwright.operators.steps import Step


def find_columns_with_missing(df: DataFrame) -> list[str]:
    """Return the names of columns with missing values, in schema order."""
    return [row.column_name for row in _collect_missing_stats(df)]


def gap_table(df: DataFrame) -> DataFrame:
    """Return the columns with missing values, sorted by missing count in descending order.

    ``pct`` is rounded half to even at two decimal places.
    """
    sorted_stats = sorted(
        _collect_missing_stats(df), key=lambda row: (-row.n_null, row.column_no)
    )

    def compute_missing_pct(row: Row) -> float:
        return float(round(Fraction(100 * row.n_null, row.n_rows), 2))

    return create_small_table(
        df.sparkSession,
        [
            (row.column_name, row.column_no, row.n_null, compute_missing_pct(row), rank)
            for rank, row in enumerate(sorted_stats, start=1)
        ],
        "column_name string, column_no int, n_missing bigint, pct double, place int",
    )


def flag_name(name: str) -> str:
    """Return the name of the missing-value flag for column ``name``."""
    return f"{name}_na_flag"


def with_missing_flags(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add a 0/1 missing-value flag per column. Defaults to all columns with missing values."""
    columns = find_columns_with_missing(df) if columns is None else columns
    return with_expressions(
        df, {flag_name(name): _missing_flag_sql(df, name) for name in columns}
    )


def compute_target_stats_by_missingness(df: DataFrame, target: str) -> DataFrame:
    """Return the target count and mean for each column's missing and non-missing rows.

    All columns are aggregated in one scan; those without missing values are then filtered out.
    """
    has_missing = F.max("_value").over(Window.partitionBy("_index")) == 1
    with_target = df.withColumn("_target", expr(sql.finite(target)))
    return (
        stack(
            with_target,
            (_missing_flag_sql(df, name) for name in df.columns),
            keep=["_target"],
        )
        .groupBy("_index", "_value")
        .agg(
            count("_target").alias("n_targets"), avg("_target").alias(f"{target}_mean")
        )
        .withColumn("has_gaps", has_missing)
        .filter("has_gaps")
        .select(
            text_at(df.columns).alias("column_name"),
            col("_value").alias("na_flag"),
            "n_targets",
            column(f"{target}_mean"),
        )
    )


@dataclass
class MeanImputer(Step):
    """Imputes missing values with the column mean, casting to double to avoid truncating it."""

    means: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], require_values: bool = False
    ) -> Self:
        """Compute column means. An empty column stays null, or raises with ``require_values``."""
        means_row = df.selectExpr(
            *(sql.mean(sql.finite(name)) for name in columns), "count(*)"
        ).first()
        means = dict(zip(columns, means_row))
        empty_cols = [name for name, mean in means.items() if mean is None]
        if require_values and empty_cols:
            raise UnfitData(
                f"no values to take a mean from in: {', '.join(empty_cols)}"
            )
        return cls(means)

    def _transform(self, df: DataFrame) -> DataFrame:
        impute_exprs = {
            name: f"coalesce(double({sql.present(df.schema[name])}), {sql.number(mean)})"
            for name, mean in self.means.items()
        }
        return with_expressions(df, impute_exprs)


def _collect_missing_stats(df: DataFrame) -> list[Row]:
    return column_info(df).filter("n_null > 0").collect()


def _missing_flag_sql(df: DataFrame, name: str) -> str:
    return f"int({sql.present(df.schema[name])} IS NULL)"

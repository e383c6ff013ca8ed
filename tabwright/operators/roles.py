"""Infer column roles from data type and cardinality."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
)

from tabwright.functions import sql
from tabwright.functions.frames import select, create_small_table
from tabwright.operators.profile import count_distinct
from tabwright.operators.quantiles import ColumnSummaries


class ColumnRole(StrEnum):
    CATEGORICAL = "categorical"
    HIGH_CARDINALITY = "high_cardinality"
    NUMERIC_CATEGORICAL = "numeric_categorical"
    NUMERIC = "numeric"
    OTHER = "other"


CATEGORY_ROLES = (ColumnRole.CATEGORICAL, ColumnRole.NUMERIC_CATEGORICAL)


@dataclass(frozen=True)
class RoleRule:
    """Cardinality thresholds for assigning column roles.

    Numeric columns are categorical below ``fewest_numbers`` distinct values. String columns are
    categorical up to ``most_categories`` distinct values. Dates and nested types get ``OTHER``.
    """

    fewest_numbers: int = 10
    most_categories: int = 20

    def role(self, data_type: DataType, n_distinct: int) -> ColumnRole:
        if isinstance(data_type, StringType):
            return (
                ColumnRole.CATEGORICAL
                if n_distinct <= self.most_categories
                else ColumnRole.HIGH_CARDINALITY
            )
        if isinstance(data_type, (NumericType, BooleanType)):
            return (
                ColumnRole.NUMERIC
                if n_distinct >= self.fewest_numbers
                else ColumnRole.NUMERIC_CATEGORICAL
            )
        return ColumnRole.OTHER


def infer_roles(df: DataFrame, rule: RoleRule = RoleRule()) -> dict[str, ColumnRole]:
    """Infer each column's role, in schema order. Results are exact even at a threshold.

    A cheap lower bound on the distinct count resolves high-cardinality columns. Exact counts are
    then computed only for the remaining low-cardinality columns.
    """
    types = {field.name: field.dataType for field in df.schema}
    counts = dict.fromkeys(types, 0)

    def get_unresolved_columns() -> list[str]:
        return [
            name
            for name, n in counts.items()
            if rule.role(types[name], n) in CATEGORY_ROLES
        ]

    if names := get_unresolved_columns():
        bounds_df = df.selectExpr(
            *(_distinct_lower_bound_sql(df.schema[name]) for name in names)
        )
        counts |= zip(names, bounds_df.first())
    if names := get_unresolved_columns():
        counts |= count_distinct(df, names).collect()
    return {name: rule.role(types[name], n) for name, n in counts.items()}


def find_numeric_role_columns(
    df: DataFrame, summaries: ColumnSummaries, rule: RoleRule = RoleRule()
) -> list[str]:
    """Return the summarized columns with the numeric role, rescanning only unresolved ones."""
    numeric = {
        name
        for name, s in summaries.items()
        if s.fewest_distinct >= rule.fewest_numbers
    }
    uncounted = {name for name, s in summaries.items() if s.n_distinct is None}
    numeric.update(
        get_columns_by_role(
            infer_roles(select(df, uncounted - numeric), rule), ColumnRole.NUMERIC
        )
    )
    return [name for name in summaries if name in numeric]


def _distinct_lower_bound_sql(field: StructField) -> str:
    """Build SQL for a lower bound on the column's distinct count.

    Each value hashes to one bit of a 64-bit mask, so the bit count cannot exceed the cardinality.
    """
    value = sql.present(field)
    bit = f"shiftleft(bigint({value} IS NOT NULL), hash({value}))"
    return f"coalesce(bit_count(bit_or({bit})), 0)"


def get_columns_by_role(
    roles: Mapping[str, ColumnRole], *target_roles: ColumnRole
) -> list[str]:
    """Return the names of columns with any of the given roles."""
    return [name for name, role in roles.items() if role in target_roles]


def build_role_report(
    spark: SparkSession, roles: Mapping[str, ColumnRole]
) -> DataFrame:
    """Report each column's role and the number of columns with that role."""
    counts = Counter(roles.values())
    return create_small_table(
        spark,
        [
            (name, role.value, role in CATEGORY_ROLES, counts[role])
            for name, role in roles.items()
        ],
        "column_name string, column_role string, is_categorical boolean, n_in_role int",
    )

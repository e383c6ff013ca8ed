"""Select, cast and derive columns. None of these operations trigger a shuffle."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tabwright.functions import sql
from tabwright.functions.frames import select, with_expressions
from tabwright.operators.steps import Step


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of numeric columns, including decimals, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_matching_columns(
    df: DataFrame, pattern: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return column names that contain a regex match, omitting the exact names in ``exclude``."""
    return [
        name for name in df.columns if re.search(pattern, name) and name not in exclude
    ]


def cast_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Cast the given columns to ``data_type``, keeping their names and positions."""
    return with_expressions(
        df, {name: f"CAST({sql.quote(name)} AS {data_type})" for name in columns}
    )


def replace_non_finite_with_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double, replacing NaN and infinite values with null."""
    finite_exprs = {name: f"double({sql.present(df.schema[name])})" for name in columns}
    return with_expressions(df, finite_exprs)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.filter(
        " AND ".join(f"{sql.present(df.schema[name])} IS NOT NULL" for name in columns)
    )


def select_features_and_target(df: DataFrame, key: str, target: str) -> DataFrame:
    """Select the key, numeric features and ``target`` in order; cast all but the key to double."""
    names = [*get_numeric_columns(df, exclude=[key, target]), target]
    return select(
        replace_non_finite_with_null(df, names), [key, *names]
    ).withColumnRenamed(target, "target")


@dataclass
class ColumnDropper(Step):
    """Drops the given columns."""

    columns: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.columns)


@dataclass
class FeatureAssembler(Step):
    """Assembles columns into an MLlib vector, allowing special characters in column names.

    Reports label the features with ``names`` if provided, otherwise with the column names.
    """

    columns: list[str]
    names: list[str] | None = None
    output: str = "features"

    def _transform(self, df: DataFrame) -> DataFrame:
        temp_columns = {
            f"_entry_{i}": sql.as_double(name) for i, name in enumerate(self.columns)
        }
        assembler = VectorAssembler(inputCols=list(temp_columns), outputCol=self.output)
        return assembler.transform(with_expressions(df, temp_columns)).drop(
            *temp_columns
        )


@dataclass
class RatioFeature(Step):
    """Adds the floating-point ratio of two columns, or null where the denominator is 0."""

    numerator: str
    denominator: str
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        ratio_expr = (
            f"try_divide({sql.finite(self.numerator)}, {sql.finite(self.denominator)})"
        )
        return with_expressions(df, {self.output: ratio_expr})


@dataclass
class ProductFeature(Step):
    """Adds the product of the given columns, as a double to avoid integer overflow."""

    factors: list[str]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df, {self.output: " * ".join(map(sql.finite, self.factors))}
        )

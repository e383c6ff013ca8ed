"""Encoders for low-cardinality columns, with fitted categories inlined in the query plan.

Categories are matched exactly: case, whitespace and Unicode normalization form all matter.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import chain, count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    format_string,
    inline,
    lit,
    map_from_arrays,
    raise_error,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.frames import column, stack_labels, text_at
from tabwright.operators.projection import get_string_columns
from tabwright.operators.steps import Step

# The category that rare values are merged into, and the name suffix for missing-value indicators.
RARE_LABEL = "Rare"
MISSING_LABEL = "nan"


@dataclass
class OrdinalEncoder(Step):
    """Adds each label's zero-based index in ``order``. Any other value fails the job."""

    column: str
    output: str
    order: list[str]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the encoded rows and the rows rejected for an unknown or missing label."""
        is_known = column(self.column).isin(self.order)
        return self.transform(df.filter(is_known)), df.filter(
            ~is_known.eqNullSafe(True)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        position = array_position(lit(self.order), column(self.column))
        error_message = format_string(
            "unknown %s: %s", lit(self.column), column(self.column)
        )
        code = when(position > 0, position - 1).otherwise(raise_error(error_message))
        return df.withColumn(self.output, code.cast("int"))


@dataclass
class RareEncoder(Step):
    """Replaces infrequent and unseen values with ``Rare``. Missing values stay missing."""

    frequent: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        min_share: float = 0.01,
    ) -> Self:
        """Find values that occur in at least ``min_share`` of rows. Defaults to all string columns.

        A column has at most ``1 / min_share`` frequent values, regardless of its cardinality.
        """
        if not 0 < min_share <= 1:
            raise ValueError(
                f"min_share must be above 0 and at most 1, not {min_share}"
            )
        columns = get_string_columns(df) if columns is None else columns
        min_count = math.ceil(Fraction(str(min_share)) * df.count())
        counts = stack_labels(df, columns).dropna().groupBy("_index", "_value").count()
        frequent = _group_values_by_column(
            counts.filter(col("count") >= min_count).collect(), columns
        )
        return cls({name: sorted(values) for name, values in frequent.items()})

    def _transform(self, df: DataFrame) -> DataFrame:
        def replace_rare(value: Column, frequent: list[str]) -> Column:
            return when(value.isNull() | value.isin(frequent), value).otherwise(
                RARE_LABEL
            )

        return df.withColumns(
            {
                name: replace_rare(_label(df, name), values)
                for name, values in self.frequent.items()
            }
        )


class Indicator(NamedTuple):
    """A 0/1 column for one category of a source column. ``category`` is None for missing values."""

    source: str
    category: str | None

    @property
    def name(self) -> str:
        return (
            f"{self.source}_{MISSING_LABEL if self.category is None else self.category}"
        )


@dataclass
class OneHotEncoder(Step):
    """Replaces columns with named 0/1 indicators, appended after the remaining columns.

    A value without an indicator (dropped, unseen or missing) is encoded as all zeros.
    """

    columns: list[str]
    indicators: list[Indicator]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.indicators = [Indicator(*pair) for pair in self.indicators]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        drop_first: bool = True,
        flag_gaps: bool = False,
        most_indicators: int = 10_000,
    ) -> Self:
        """Collect the categories, sorting strings by code point and numbers numerically.

        ``drop_first`` omits each column's first category, which the others imply.
        ``flag_gaps`` adds an indicator for missing values. ``most_indicators`` limits the total
        number of categories; ``indicators.IndicatorIndexer`` splits any number across tables.
        """
        distinct_rows = (
            stack_labels(df, columns).dropna().distinct().take(most_indicators + 1)
        )
        if len(distinct_rows) > most_indicators:
            raise UnfitData(
                f"more than {most_indicators} categories in: {', '.join(columns)}"
            )
        indicators = []
        for name, values in _group_values_by_column(distinct_rows, columns).items():
            is_numeric = isinstance(df.schema[name].dataType, NumericType)
            categories = sorted(values, key=Decimal if is_numeric else None)[
                int(drop_first) :
            ]
            indicators += [Indicator(name, category) for category in categories]
            indicators += [Indicator(name, None)] if flag_gaps else []
        return cls(list(columns), indicators)

    def indicator_columns(self, df: DataFrame) -> list[str]:
        """Return a unique output column name for each indicator when encoding ``df``.

        Spark column names are case-insensitive, so colliding names get a suffix such as ``__2``.
        """
        used_names = {
            _fold_case(name) for name in df.columns if name not in self.columns
        }
        names = []
        for indicator in self.indicators:
            candidates = chain(
                [indicator.name], (f"{indicator.name}__{i}" for i in count(2))
            )
            names.append(
                next(name for name in candidates if _fold_case(name) not in used_names)
            )
            used_names.add(_fold_case(names[-1]))
        return names

    def set_indicators(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the encoding in sparse form: one row per input row and encoded column.

        ``indicator_no`` and ``indicator_name`` identify the active indicator, or are null if none.
        """
        entries = (
            struct(
                lit(name).alias("column_name"),
                _label(df, name).alias("category"),
                self._indicator_no(df, name).alias("indicator_no"),
            )
            for name in self.columns
        )
        indicator_name = text_at(
            (indicator.name for indicator in self.indicators), "indicator_no"
        )
        sparse_df = df.select(*map(column, keep), inline(array(*entries)))
        return sparse_df.withColumn("indicator_name", indicator_name)

    def _indicator_no(self, df: DataFrame, name: str) -> Column:
        enumerated = enumerate(self.indicators)
        index_by_category = {
            category: i for i, (source, category) in enumerated if source == name
        }
        missing_index = lit(index_by_category.pop(None, None)).cast("int")
        lookup = map_from_arrays(
            lit(list(index_by_category)).cast("array<string>"),
            lit(list(index_by_category.values())).cast("array<int>"),
        )
        value = _label(df, name)
        return when(value.isNull(), missing_index).otherwise(
            try_element_at(lookup, value)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        index_cols = {name: f"_indicator_{i}" for i, name in enumerate(self.columns)}
        indexed_df = df.withColumns(
            {index_cols[name]: self._indicator_no(df, name) for name in index_cols}
        )
        indicator_exprs = (
            expr(f"int({index_cols[indicator.source]} <=> {i})").alias(name)
            for i, (indicator, name) in enumerate(
                zip(self.indicators, self.indicator_columns(df))
            )
        )
        passthrough_cols = (
            sql.quote(name) for name in df.columns if name not in self.columns
        )
        return indexed_df.select(*passthrough_cols, *indicator_exprs)


def _fold_case(name: str) -> str:
    """Case-fold a name, uppercasing first as the JVM does so that a dotless i matches ``i``."""
    return name.upper().casefold()


def _label(df: DataFrame, name: str) -> Column:
    return expr(sql.label(df.schema[name]))


def _group_values_by_column(
    rows: Iterable, columns: Sequence[str]
) -> dict[str, list[str]]:
    values = {name: [] for name in columns}
    for row in rows:
        values[columns[row["_index"]]].append(row["_value"])
    return values

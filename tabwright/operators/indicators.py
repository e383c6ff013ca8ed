"""One-hot encoding for high-cardinality columns.

``OneHotEncoder`` inlines its categories in the query plan, which suits model features. This module
indexes them in a distributed lookup table and joins it, collecting at most one batch at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, inline, lit, struct, when

from tabwright.functions import sql
from tabwright.functions.frames import column, select
from tabwright.operators.encoding import Indicator, OneHotEncoder
from tabwright.operators.labels import LabelEncoder, get_code_column_name

COLUMNS_PER_TABLE = 1000


@dataclass(frozen=True)
class IndicatorIndexer:
    """Indexes one indicator per category by column and value, dropping each column's first."""

    labels: LabelEncoder

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Find the distinct categories of each column."""
        return cls(LabelEncoder.fit(df, columns))

    def __len__(self) -> int:
        return self._starts()[-1]

    def ones(self, df: DataFrame, key: str) -> DataFrame:
        """Return the ``key``, ``indicator_no`` and ``indicator_name`` of every active indicator."""

        def build_entry(name: str, offset: int) -> Column:
            name_expr = concat(lit(f"{name}_"), expr(sql.label(df.schema[name])))
            return struct(
                _indicator_index_expr(column(get_code_column_name(name)), offset),
                name_expr.alias("indicator_name"),
            )

        encoded_df = self.labels.transform(select(df, [key, *self.labels.codes]))
        entries = inline(array(*map(build_entry, self.labels.codes, self._starts())))
        return encoded_df.select(column(key), entries).filter(
            "indicator_no IS NOT NULL"
        )

    def tables(
        self, df: DataFrame, key: str, width: int = COLUMNS_PER_TABLE
    ) -> Iterator[DataFrame]:
        """Yield one-hot encoded tables, each with all rows and up to ``width`` indicator columns.

        The first table also keeps all non-encoded columns; later tables keep only the ``key``.
        """
        category = col("_value").cast("string")
        lookups = (
            codes.table.select(
                _indicator_index_expr(col("_code"), offset), lit(name), category
            )
            for (name, codes), offset in zip(self.labels.codes.items(), self._starts())
        )
        lookup_df = reduce(DataFrame.union, lookups)
        columns = list(self.labels.codes)
        for start in range(0, max(len(self), 1), width):
            batch = lookup_df.filter(
                col("indicator_no").between(start, start + width - 1)
            ).collect()
            encoder = OneHotEncoder(
                columns, [Indicator(*row[1:]) for row in sorted(batch)]
            )
            yield encoder.transform(select(df, [key, *columns]) if start else df)

    def _starts(self) -> list[int]:
        sizes = (max(codes.n_values - 1, 0) for codes in self.labels.codes.values())
        return list(accumulate(sizes, initial=0))


def _indicator_index_expr(code: Column, offset: int) -> Column:
    return when(code > 0, code + (offset - 1)).cast("int").alias("indicator_no")

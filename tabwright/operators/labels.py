"""Label encoding at any cardinality: maps a value to its rank among the distinct values."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    spark_partition_id,
    when,
)

from tabwright.functions import sql
from tabwright.operators.ordering import RangeSlices
from tabwright.session import checkpoint_to_parquet, run_concurrently

BROADCAST_THRESHOLD_BYTES = 32 * 1024**2

# Per-entry overhead in a broadcast table, on top of the value's size as a string.
_ENTRY_BYTES = 64

# A hot key occurs in at least this fraction of rows, so a column has at most 10,000 hot keys.
_HOT_KEY_FRACTION = 0.0001


class LabelCodeTable(NamedTuple):
    """One column's stored ``(_value, _code, count)`` lookup table and its size statistics."""

    table: DataFrame
    n_values: int
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Self:
        values = df.select(expr(sql.present(df.schema[name])).alias("_value")).dropna()
        counts = checkpoint_to_parquet(values.groupBy("_value").count())
        n_values, n_rows, n_bytes = counts.selectExpr(
            "count(*)",
            "sum(count)",
            f"sum(octet_length(string(_value)) + {_ENTRY_BYTES})",
        ).first()
        lookup_df = RangeSlices(counts, [col("_value")]).numbered("_code")
        return cls(lookup_df, n_values, n_rows or 0, n_bytes or 0)


class LabelEncoder(Transformer):
    """Adds ``new_<column>_num``, each value's zero-based index among the sorted fitted values.

    Missing and unseen values are encoded as null. A column's lookup table is broadcast if its size
    is at most ``broadcast_bytes``. Otherwise a salted shuffle join is used to avoid skew from hot
    keys and nulls.
    """

    def __init__(self, codes: dict[str, LabelCodeTable], broadcast_bytes: int) -> None:
        super().__init__()
        self.codes = codes
        self.broadcast_bytes = broadcast_bytes

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> Self:
        """Assign a code to each distinct value of each column."""
        tables = run_concurrently(
            df.sparkSession, *(partial(LabelCodeTable.of, df, name) for name in columns)
        )
        return cls(dict(zip(columns, tables)), broadcast_bytes)

    def _transform(self, df: DataFrame) -> DataFrame:
        for name, codes in self.codes.items():
            keyed_df = df.withColumn("_value", expr(sql.present(df.schema[name])))
            if codes.n_bytes <= self.broadcast_bytes:
                encoded_df = keyed_df.join(
                    broadcast(codes.table.drop("count")), "_value", "left"
                )
            else:
                encoded_df = _salted_join(keyed_df, codes.table, codes.n_rows)
            df = encoded_df.withColumn(get_code_column_name(name), col("_code")).drop(
                "_value", "_code"
            )
        return df


def get_code_column_name(name: str) -> str:
    """Return the name of the label-encoded output column for column ``name``."""
    return f"new_{name}_num"


def with_label_codes(
    df: DataFrame,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Fit a ``LabelEncoder`` on ``df`` and return the transformed DataFrame."""
    return LabelEncoder.fit(df, columns, broadcast_bytes).transform(df)


def _salted_join(keyed_df: DataFrame, codes: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast-join hot keys first, then salt hot and null keys to avoid shuffle join skew."""
    hot_codes = codes.filter(col("count") >= _HOT_KEY_FRACTION * n_rows).selectExpr(
        "_value", "_code AS _hot"
    )
    salted_codes = codes.selectExpr("_value", "_code", "hash(_value) AS _salt")
    is_hot_or_null = col("_hot").isNotNull() | col("_value").isNull()
    return (
        keyed_df.join(broadcast(hot_codes), "_value", "left")
        .withColumn(
            "_salt",
            when(is_hot_or_null, spark_partition_id()).otherwise(F.hash("_value")),
        )
        .join(salted_codes, ["_value", "_salt"], "left")
        .withColumn("_code", coalesce("_hot", "_code"))
        .drop("_hot", "_salt")
    )

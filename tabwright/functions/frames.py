"""DataFrame reshaping helpers.

Most reports cover many columns. They unpivot the columns into ``(_index, _value)`` rows before
grouping, so one small aggregation handles any number of columns without extra Spark jobs.
"""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions import sql


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(sql.quote(name))


def select(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.select(*map(sql.quote, names))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def stack(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot expressions into ``(_index, _value)`` rows, retaining the ``keep`` columns."""
    return df.selectExpr(
        *map(sql.quote, keep),
        f"posexplode({sql.array(expressions)}) AS (_index, _value)",
    )


def stack_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as doubles, converting missing values to null."""
    stacked_df = stack(df, map(sql.as_double, columns), keep)
    return stacked_df.withColumn("_value", F.expr(sql.finite("_value")))


def stack_labels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type as category labels, converting missing values to null."""
    stacked_df = stack(df, (sql.label(df.schema[name]) for name in columns), keep)
    return stacked_df.withColumn("_value", col("_value").cast("string"))


def pad_stacked_indices(stacked_df: DataFrame, n_columns: int) -> DataFrame:
    """Add a row of nulls per stacked column, so that each forms a group even in an empty table."""
    padding_df = stacked_df.sparkSession.range(0, n_columns, numPartitions=1)
    return stacked_df.unionByName(
        padding_df.selectExpr("int(id) AS _index"), allowMissingColumns=True
    )


def text_at(texts: Iterable[str], index_col: str = "_index") -> Column:
    """Index a short list of strings, such as the stacked column names, by ``index_col``."""
    return lit(list(texts)).cast("array<string>")[col(index_col)]


def number_at(numbers: Iterable[float | None], index_col: str = "_index") -> Column:
    """Index a short list of fitted numeric values by ``index_col``."""
    return F.expr(
        f"CAST({sql.array(map(sql.number, numbers))} AS array<double>)[{index_col}]"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted statistics.

    Intended for results that scale with the number of columns or parameters, not input rows.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

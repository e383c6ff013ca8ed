"""Read CSV files of any layout, matching columns by name and inferring types from all values.

The dialect follows RFC 4180. A quoted field may contain separators and line breaks, and quotes are
escaped by doubling. Records end with LF or CRLF, blank lines are skipped, and a backslash is a
literal character. Each file starts with its own header.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    nullifzero,
    nvl2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tabwright.errors import UnfitData
from tabwright.functions.frames import column
from tabwright.session import checkpoint_to_parquet

# Tokens that pandas and spreadsheets treat as missing values.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "<NA>",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_WHITESPACE_CHARS = " \t\r\n"

# Broadcast the file layouts up to about 32 MB, which avoids a shuffle and preserves record order.
_MAX_BROADCAST_POSITIONS = 8_000_000
_POSITIONS_PER_PATH = 64


@dataclass(frozen=True)
class FieldFormat:
    """Missing-value tokens and regex patterns for numbers and, optionally, booleans."""

    missing: tuple[str, ...] = MISSING_TOKENS
    integer: str = rf"[{_WHITESPACE_CHARS}]*[-+]?[0-9]+[{_WHITESPACE_CHARS}]*"
    decimal: str = (
        rf"[{_WHITESPACE_CHARS}]*[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?[{_WHITESPACE_CHARS}]*"
        r"|[-+]?(?i:inf|infinity)"
    )
    boolean: str | None = "(?i:true|false)"

    def value(self, text: Column) -> Column:
        """Return the field's text, or null if it is a missing-value token."""
        return when(~text.isin(*self.missing), text)

    def infer_types(
        self, fields: DataFrame, text_col: str, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return the narrowest ``inferred_type`` that can represent all values in each group.

        The type is ``boolean``, ``bigint``, ``double`` or ``string``. An all-missing group is
        ``double``. Integers that overflow bigint are usually IDs, so they stay exact as strings.
        """
        field = column(text_col)

        def matches(pattern: str | None) -> Column:
            return field.rlike(rf"\A(?:{pattern})\z") if pattern else lit(False)

        # Type codes are ordered so that a group's minimum and maximum determine its type.
        type_code = (
            when(self.value(field).isNull(), None)
            .when(matches(self.integer), nvl2(field.try_cast("bigint"), lit(0), lit(1)))
            .when(matches(self.decimal), 2)
            .when(matches(self.boolean), 3)
            .otherwise(4)
        )
        type_names = lit(["bigint", "string", "double", "boolean", "string"])
        common_type_code = expr(
            "IF(max(_kind) = 3 AND min(_kind) < 3, 4, coalesce(max(_kind), 2))"
        )
        return (
            fields.withColumn("_kind", type_code)
            .groupBy(*map(column, group_cols))
            .agg(
                type_names[common_type_code].alias("inferred_type"),
                expr("count(_kind) AS n_values"),
                expr("count(*) - count(_kind) AS n_missing"),
            )
        )


@dataclass(frozen=True)
class CsvFiles:
    """The data records of a set of CSV files, parsed once, and the column names in their headers.

    An empty name becomes ``Unnamed: <position>``. Names are matched case-insensitively across
    files, as in Spark. Within a file, duplicate names become ``name.1``, ``name.2``.
    """

    records: DataFrame
    names: list[str]

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        path: str,
        separator: str = ",",
        multi_line: bool = True,
    ) -> Self:
        """Parse the files at ``path``. Disabling ``multi_line`` makes large files splittable."""
        records_df = checkpoint_to_parquet(
            _parse_records(spark, path, separator, multi_line)
        )
        headers_df = checkpoint_to_parquet(
            _explode_header_columns(_extract_headers(records_df))
        )
        first_occurrence = F.min(struct("file", "position", "name")).alias("first")
        ordered_names_df = (
            headers_df.groupBy(lower("name")).agg(first_occurrence).orderBy("first")
        )
        names = [name for (name,) in ordered_names_df.select("first.name").collect()]

        entries = collect_list(struct(lower("name"), "position"))
        layouts_df = headers_df.groupBy("file", "header_place").agg(
            count("*").alias("width"), map_from_entries(entries).alias("own")
        )
        names_array = lit(names).cast("array<string>")
        positions = transform(
            names_array, lambda name: try_element_at("own", lower(name))
        )
        layouts_df = checkpoint_to_parquet(
            layouts_df.withColumn("positions", positions).drop("own")
        )
        if (
            layouts_df.count() * (len(names) + _POSITIONS_PER_PATH)
            <= _MAX_BROADCAST_POSITIONS
        ):
            layouts_df = broadcast(layouts_df)
        return cls(
            records_df.join(layouts_df, "file").where("place > header_place"), names
        )

    def surplus(self) -> DataFrame:
        """Return the ``file`` and ``fields`` of records with more fields than their header."""
        return self.records.where("size(fields) > width").select("file", "fields")

    def table(self, fields: FieldFormat = FieldFormat()) -> DataFrame:
        """Return typed records, excluding those with extra fields. Missing columns are null."""
        valid_df = self.records.where("size(fields) <= width")
        aligned_df = valid_df.selectExpr(
            "transform(positions, at -> get(fields, at)) AS texts"
        )
        types_df = fields.infer_types(
            aligned_df.select(posexplode("texts")), "col", ["pos"]
        )
        types = dict(types_df.select("pos", "inferred_type").collect())
        return aligned_df.select(
            *(
                fields.value(col("texts")[index])
                .cast(types.get(index, "double"))
                .alias(name)
                for index, name in enumerate(self.names)
            )
        )


def read_csv(
    spark: SparkSession,
    path: str,
    fields: FieldFormat = FieldFormat(),
    separator: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files into a typed DataFrame. Raise if a record has more fields than its header."""
    files = CsvFiles.scan(spark, path, separator, multi_line)
    if malformed_row := files.surplus().first():
        raise UnfitData(
            f"a record of {malformed_row.file} has surplus fields: {malformed_row.fields}"
        )
    return files.table(fields)


def _parse_records(
    spark: SparkSession, path: str, separator: str, multi_line: bool
) -> DataFrame:
    """Return ``(file, place, fields)`` per record, with ``place`` increasing within each file.

    Spark's parser finds record boundaries but enforces a fixed field count. With a one-field
    schema, it returns longer records raw in the corrupt record column, which is then split here.
    """
    reader = spark.read.options(
        sep=separator,
        escape='"',
        lineSep="\n",
        multiLine=multi_line,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord="text",
    )
    raw_df = reader.schema("only string, text string").csv(path)
    escaped_separator = rf"\x{{{ord(separator):x}}}"
    record = regexp_replace("text", "\\A\N{BYTE ORDER MARK}?\n*|\r?\n?\\z", "")
    pattern = rf'("(?:[^"]++|"")*+"|[^{escaped_separator}]*+){escaped_separator}'
    raw_fields = regexp_extract_all(concat(record, lit(separator)), lit(pattern))
    single_field = regexp_replace(coalesce("only", lit("")), r"\r\z", "")
    fields = when(isnull("text"), array(single_field)).otherwise(
        transform(raw_fields, _unquote)
    )
    block_start = col("_metadata.file_block_start")
    row_id = monotonically_increasing_id()
    return raw_df.where(isnotnull("text") | single_field.rlike(r"[^ \t]")).select(
        col("_metadata.file_path").alias("file"),
        struct(block_start.alias("start"), row_id.alias("row")).alias("place"),
        fields.alias("fields"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return each ``file`` with its ``header`` record and that record's ``header_place``.

    Taking the minimum of a struct or array makes Spark sort all rows in a task. A numeric minimum
    per file split avoids that sort, and the header is then retrieved by joining on its position.
    """
    split_starts_df = records_df.groupBy("file", "place.start").agg(
        F.min("place.row").alias("row")
    )
    positions_df = checkpoint_to_parquet(
        split_starts_df.groupBy("file").agg(
            F.min(struct("start", "row")).alias("place")
        )
    )
    can_broadcast = (
        positions_df.count() * _POSITIONS_PER_PATH <= _MAX_BROADCAST_POSITIONS
    )
    headers_df = records_df.join(
        positions_df.hint("broadcast" if can_broadcast else "shuffle_hash"),
        positions_df.columns,
    )
    return headers_df.selectExpr("file", "place AS header_place", "fields AS header")


def _explode_header_columns(headers_df: DataFrame) -> DataFrame:
    """Return one row per file and ``position``, with a ``name`` that is unique within the file."""
    exploded_df = headers_df.selectExpr(
        "file", "header_place", "posexplode(header) AS (position, name)"
    )
    named_df = exploded_df.withColumn(
        "name", expr("IF(name = '', concat('Unnamed: ', position), name)")
    )
    name_window = Window.partitionBy("file", lower("name")).orderBy("position")
    duplicate_index = row_number().over(name_window) - 1
    return named_df.withColumn(
        "name", concat_ws(".", "name", nullifzero(duplicate_index))
    )

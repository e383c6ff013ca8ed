"""Load CSV exports of season records, validating each line against the declared schema.

Every comma is a delimiter; fields are not quoted or trimmed. Headers and empty lines may appear
anywhere. Spark's CSV parser accepts ``+5`` or ``1e3`` as numbers and silently drops empty lines,
so the files are read as text and each line is matched against a regex built from the schema.

An export is a file in the input directory, or a subdirectory of part files for a large export.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    get,
    posexplode,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, LongType, StringType

from tabwright.session import unless_set
from tabwright.sources.csv_files import FieldFormat
from tabwright.sources.files import qualify_path
from tabwright.sources.outputs import PARTITION_COLUMN, OutputVersion
from tabwright.sources.tables import SEASON_COLUMNS, SEASON_SCHEMA

# Header prefix and field format of an export. Eighteen digits always fit in a bigint.
HEADER_PREFIX = "AtBat,"
EXPORT_FIELD_FORMAT = FieldFormat(
    missing=("NA", "N/A", ""),
    integer=r"-?[0-9]{1,18}",
    decimal=r"-?[0-9]{1,18}(?:\.[0-9]+)?",
    boolean=None,
)

# Columns of the output tables: seasons for valid lines, quarantine for malformed ones.
OUTPUT_TABLE_COLUMNS = {
    "seasons": ("export", "file_id", *SEASON_COLUMNS),
    "quarantine": ("export", "file_id", "line_text", "reason"),
}

# Exports are many small files. By default Spark lists each directory in a separate task and reads
# only 32 files per task, which produces tiny output files that slow down every later scan.
_SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": "128k",
}

# Matches the 7 in "export-7.csv" or "file_id=7". A hyphen is a minus sign only after "=".
_FILE_ID_PATTERN = "(?:(?<==)-)?[0-9]+"

_MISSING_PATTERN = "|".join(map(re.escape, EXPORT_FIELD_FORMAT.missing))
_FIELD_PATTERNS = {
    LongType(): f"(?:{EXPORT_FIELD_FORMAT.integer}|{_MISSING_PATTERN})",
    DoubleType(): f"(?:{EXPORT_FIELD_FORMAT.decimal}|{_MISSING_PATTERN})",
    StringType(): "[^,]*+",
}
_VALID_LINE_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[field.dataType] for field in SEASON_SCHEMA) + r"\z"
)


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read a directory as a batch or stream of ``line_text``, tagged with its source and ``part``.

    ``export`` is the export's name and ``file_id`` the first number in it, if any. ``part`` is
    ``skipped`` for headers and empty lines, ``seasons`` for valid lines and ``quarantine`` for
    the rest. Lines end with LF or CRLF; a CR anywhere else is preserved.
    """
    raw_df = reader.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    depth = len(qualify_path(raw_df.sparkSession, input_dir).split("/"))
    export_name = substring_index(
        substring_index("_metadata.file_path", "/", depth + 1), "/", -1
    )
    lines_df = raw_df.select(
        export_name.alias("export"),
        expr(
            "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text"
        ),
    )
    line = col("line_text")
    partition = (
        when((line == "") | line.startswith(HEADER_PREFIX), "skipped")
        .when(line.rlike(_VALID_LINE_PATTERN), "seasons")
        .otherwise("quarantine")
    )
    file_id = regexp_extract("export", _FILE_ID_PATTERN, 0)
    return lines_df.withColumns(
        {"file_id": file_id.try_cast("bigint"), PARTITION_COLUMN: partition}
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns. Malformed lines keep their text and get a reason."""
    fields = col("fields")
    partition = col(PARTITION_COLUMN)
    reason = when(size(fields) == len(SEASON_SCHEMA), "malformed number").otherwise(
        format_string(f"%d fields instead of {len(SEASON_SCHEMA)}", size(fields))
    )
    return lines_df.withColumn("fields", _fields()).select(
        *("export", "file_id"),
        *(
            when(partition == "seasons", _cast_field(fields, name)).alias(name)
            for name in SEASON_COLUMNS
        ),
        when(partition == "quarantine", col("line_text")).alias("line_text"),
        when(partition == "quarantine", reason).alias("reason"),
        partition,
    )


def write_parsed_lines(parsed_df: DataFrame, version: OutputVersion) -> DataFrame:
    """Write ``seasons`` and ``quarantine`` in a single pass and return all written lines."""
    return version.write_parts(parsed_df, OUTPUT_TABLE_COLUMNS)


def load(input_dir: str, version: OutputVersion) -> DataFrame:
    """Load a directory of exports into ``seasons`` and ``quarantine``, and return ``seasons``."""
    with unless_set(version.spark, _SMALL_FILE_SETTINGS):
        write_parsed_lines(
            parse_lines(read_lines(version.spark.read, input_dir)), version
        )
    return version.read("seasons")


def compute_export_stats(parsed_df: DataFrame) -> DataFrame:
    """Compute each export's line counts by status, and the count and sum of loaded salaries."""
    return parsed_df.groupBy("export", "file_id").agg(
        expr(f"count_if({PARTITION_COLUMN} = 'skipped') AS n_skipped"),
        expr(f"count_if({PARTITION_COLUMN} = 'seasons') AS n_loaded"),
        expr(f"count_if({PARTITION_COLUMN} = 'quarantine') AS n_quarantined"),
        count("salary").alias("n_salaries"),
        F.sum("salary").alias("salary_sum"),
    )


def merge_export_stats(stats_df: DataFrame) -> DataFrame:
    """Sum partial statistics into one row per export."""
    sums = (
        F.sum(name).alias(name) for name in stats_df.drop("export", "file_id").columns
    )
    return stats_df.groupBy("export", "file_id").agg(*sums)


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer each field's type per file, using only data lines with the expected field count."""
    records_df = lines_df.filter(~col("line_text").startswith(HEADER_PREFIX))
    fields_df = (
        records_df.filter(size(_fields()) == len(SEASON_SCHEMA))
        .select("file_id", posexplode(_fields()).alias("position", "text"))
        .withColumn("field_no", col("position") + 1)
    )
    return EXPORT_FIELD_FORMAT.infer_types(fields_df, "text", ["file_id", "field_no"])


def _fields() -> Column:
    return split("line_text", ",")


def _cast_field(fields: Column, name: str) -> Column:
    text = EXPORT_FIELD_FORMAT.value(get(fields, SEASON_COLUMNS.index(name)))
    return text.try_cast(SEASON_SCHEMA[name].dataType)

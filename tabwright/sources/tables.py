"""Parquet table reader, season schema and column groups for the baseball tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Schema of an exported season record: batting, years played, career totals, fielding and salary.
SEASON_SCHEMA = StructType(
    [
        StructField("at_bat", LongType()),
        StructField("hits", LongType()),
        StructField("hm_run", LongType()),
        StructField("runs", LongType()),
        StructField("rbi", LongType()),
        StructField("walks", LongType()),
        StructField("years_played", LongType()),
        StructField("c_at_bat", LongType()),
        StructField("c_hits", LongType()),
        StructField("c_hm_run", LongType()),
        StructField("c_runs", LongType()),
        StructField("c_rbi", LongType()),
        StructField("c_walks", LongType()),
        StructField("league", StringType()),
        StructField("division", StringType()),
        StructField("put_outs", LongType()),
        StructField("assists", LongType()),
        StructField("errors", LongType()),
        StructField("salary", DoubleType()),
        StructField("new_league", StringType()),
    ]
)

SEASON_COLUMNS = tuple(SEASON_SCHEMA.names)
COUNT_COLUMNS = tuple(
    field.name for field in SEASON_SCHEMA if field.dataType == LongType()
)
COUNT_AND_SALARY_COLUMNS = (*COUNT_COLUMNS, "salary")
ID_COLUMNS = ("record_id", "player_id", "club_id")
CATEGORICAL_COLUMNS = ("league", "division", "new_league", "field_position", "agency")

# Sort key for updates to the same record; the highest value takes precedence.
UPDATE_ORDER = ("changed_at", "update_id")

SPLIT_COUNT_COLUMNS = tuple(
    f"{situation}_{stat}"
    for situation in (
        "home",
        "away",
        "day",
        "night",
        "vs_left",
        "vs_right",
        "early",
        "late",
    )
    for stat in ("at_bat", "hits", "hm_run", "runs", "rbi", "walks")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, as either a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_measure_columns(splits_df: DataFrame) -> list[str]:
    """Return the numeric columns of ``batting_splits``, excluding its key."""
    numeric_cols = (
        field.name
        for field in splits_df.schema
        if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name != "record_id"]

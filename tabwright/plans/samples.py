"""Training datasets built from season records."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.projection import drop_incomplete_rows
from tabwright.sources.tables import COUNT_COLUMNS, COUNT_AND_SALARY_COLUMNS, read_table


def drop_missing_salaries(seasons: DataFrame) -> DataFrame:
    """Drop records with a missing salary, allowing missing values in other columns."""
    return drop_incomplete_rows(seasons, ["salary"])


def salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the record ID, count columns and salary, dropping incomplete rows."""
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *COUNT_AND_SALARY_COLUMNS
    )
    return drop_incomplete_rows(seasons, COUNT_AND_SALARY_COLUMNS)


def load_all_star_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the record ID, count columns and all-star label for complete rows labeled 0 or 1."""
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *COUNT_COLUMNS, "all_star"
    )
    return drop_incomplete_rows(seasons, COUNT_COLUMNS).filter("all_star IN (0, 1)")

"""Ingestion jobs that load CSV exports and upsert season updates."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.upsert import get_latest_per_key, upsert
from tabwright.sources import exports
from tabwright.sources.csv_files import CsvFiles
from tabwright.sources.outputs import publish
from tabwright.sources.tables import UPDATE_ORDER, read_table


def load_season_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV exports into a typed table, quarantining malformed lines.

    Publishes ``seasons`` and ``quarantine``. Every row records its source ``export``.
    """
    with publish(spark, output_dir) as output:
        return exports.load(input_dir, output)


def load_csv_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files whose headers may differ into one table, matching columns by name.

    Publishes the ``table`` and a ``quarantine`` table of records with extra fields.
    """
    files = CsvFiles.scan(spark, input_dir)
    with publish(spark, output_dir) as output:
        return output.write_all(
            {"table": files.table(), "quarantine": files.surplus()}
        )["table"]


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of every archived export to detect schema mismatches."""
    return exports.infer_field_types(read_table(spark, data_dir, "season_lines"))


def merge_season_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each record into the season table.

    Publishes ``player_seasons`` and a ``quarantine`` table of updates with a null ``record_id``.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    updates = read_table(spark, data_dir, "season_updates")
    latest_updates = (
        get_latest_per_key(
            updates.filter("record_id IS NOT NULL"), "record_id", UPDATE_ORDER
        )
        .withColumnRenamed("update_id", "last_update_id")
        .drop("changed_at", "sent_at")
    )
    with publish(spark, output_dir) as output:
        output_tables = output.write_all(
            {
                "player_seasons": upsert(seasons, latest_updates, "record_id"),
                "quarantine": updates.filter("record_id IS NULL").distinct(),
            }
        )
    return output_tables["player_seasons"]

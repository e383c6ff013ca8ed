"""Streaming ingestion of CSV exports from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources import exports
from tabwright.sources.outputs import OutputFolder, OutputVersion
from tabwright.streaming.runtime import Pace, create_file_stream_reader, publish_batches


def stream_load_season_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest exports as they arrive, validate every line, and return load statistics per export.

    Each batch atomically appends to ``seasons`` and ``quarantine`` and updates ``tally``, so the
    three stay consistent. Use ``OutputFolder.read_all`` to read either of the first two in full.
    """
    folder = OutputFolder.at(spark, output_dir)
    parsed_lines = exports.parse_lines(
        exports.read_lines(create_file_stream_reader(spark, pace), input_dir)
    )
    stats_schema = exports.compute_export_stats(parsed_lines).schema

    def load_batch(batch_df: DataFrame, version: OutputVersion) -> None:
        batch_stats = exports.compute_export_stats(
            exports.write_parsed_lines(batch_df, version)
        )
        stats_to_compact = folder.read_across(
            folder.absorbed_by(version.number), "tally", stats_schema
        )
        version.write(
            "tally", exports.merge_export_stats(batch_stats.union(stats_to_compact))
        )

    publish_batches(parsed_lines, folder, load_batch, pace)
    partial_stats = folder.read_across(
        folder.covering(folder.count()), "tally", stats_schema
    )
    return exports.merge_export_stats(partial_stats).selectExpr(
        *("export", "file_id", "n_skipped", "n_loaded", "n_quarantined"),
        "n_loaded - n_salaries AS n_no_salary",
        "try_divide(salary_sum, n_salaries) AS salary_mean",
    )

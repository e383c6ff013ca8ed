"""Streaming monitoring jobs: column profiling, outlier alerts, salary scoring and daily errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions import sql
from tabwright.functions.frames import create_small_table, stack_numbers, text_at
from tabwright.models.linear import LinearModel
from tabwright.models.metrics import regression_aggregates
from tabwright.operators.missing import MeanImputer
from tabwright.operators.outliers import OutlierLimits
from tabwright.operators.projection import drop_incomplete_rows
from tabwright.operators.steps import Chain
from tabwright.plans import samples
from tabwright.sources.outputs import OutputFolder
from tabwright.sources.tables import COUNT_COLUMNS, COUNT_AND_SALARY_COLUMNS, read_table
from tabwright.streaming.runtime import (
    Pace,
    append_to_table,
    load_or_fit_model,
    publish_complete_aggregate,
    read_table_stream,
    deduplicate_stream,
)


def stream_column_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain null counts and summary statistics for the numeric columns of the update stream.

    Deduplicates on ``update_id`` and publishes ``profile`` after every batch.
    """
    updates = read_table_stream(spark, data_dir, "season_updates", pace)
    unique_updates = deduplicate_stream(
        updates.select("update_id", *COUNT_AND_SALARY_COLUMNS), ["update_id"]
    )
    running_stats = (
        stack_numbers(unique_updates, COUNT_AND_SALARY_COLUMNS)
        .groupBy(text_at(COUNT_AND_SALARY_COLUMNS).alias("column_name"))
        .agg(
            expr("count(_value) AS n_values"),
            expr("count_if(_value IS NULL) AS n_null"),
            expr("avg(_value) AS mean"),
            expr(f"stddev_samp(_value) * int({sql.varies('_value')}) AS std"),
            expr("min(_value) AS min_value"),
            expr("max(_value) AS max_value"),
        )
    )
    profile = publish_complete_aggregate(
        running_stats, OutputFolder.at(spark, output_dir), "profile", pace
    )
    column_names_df = create_small_table(
        spark, [(name,) for name in COUNT_AND_SALARY_COLUMNS], "column_name string"
    )
    return column_names_df.join(profile, "column_name", "left").fillna(
        0, ["n_values", "n_null"]
    )


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit an alert for each incoming value outside the outlier limits fitted on historical data.

    Appends to the ``alerts`` table. Deduplication state holds only alerts, not every update.
    """

    def fit_limits() -> OutlierLimits:
        return OutlierLimits.fit(
            read_table(spark, data_dir, "player_seasons"), COUNT_AND_SALARY_COLUMNS
        )

    folder = OutputFolder.at(spark, output_dir)
    updates = read_table_stream(spark, data_dir, "season_updates", pace)
    alerts = (
        load_or_fit_model(folder, OutlierLimits, fit_limits)
        .outlying_values(updates, keep=["update_id", "record_id"])
        .select(
            "update_id", "column_name", "record_id", "observed", "low_limit", "up_limit"
        )
    )
    unique_alerts = deduplicate_stream(alerts, ["update_id", "column_name"])
    return append_to_table(unique_alerts, folder, "alerts", pace)


def stream_score_salaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Predict a salary for each incoming update using a linear model trained on historical data.

    Appends to the ``predictions`` table.
    """

    def fit_pipeline() -> Chain:
        stages = [
            MeanImputer.estimator(columns=COUNT_COLUMNS, require_values=True),
            LinearModel.estimator(
                features=COUNT_COLUMNS, target="salary", output="predicted_salary"
            ),
        ]
        return Chain.fit(
            samples.drop_missing_salaries(
                read_table(spark, data_dir, "player_seasons")
            ),
            stages,
        )

    folder = OutputFolder.at(spark, output_dir)
    predictions = (
        load_or_fit_model(folder, Chain, fit_pipeline)
        .transform(read_table_stream(spark, data_dir, "season_updates", pace))
        .select("update_id", "record_id", "predicted_salary")
    )
    return append_to_table(
        deduplicate_stream(predictions, ["update_id"]), folder, "predictions", pace
    )


def stream_daily_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track salary forecast errors per UTC day; late reports update their event-time day.

    Deduplicates on ``report_id`` and publishes ``daily_errors`` after every batch.
    """
    reports = read_table_stream(spark, data_dir, "scout_reports", pace)
    utc_day = "date_from_unix_date(int(floor(unix_micros(written_at) / 86400e6))) AS report_day"
    valid_reports = drop_incomplete_rows(
        reports, ["written_at", "salary", "salary_estimate"]
    )
    dated_reports = valid_reports.selectExpr(
        "report_id", utc_day, "salary", "salary_estimate"
    )
    daily_errors = (
        deduplicate_stream(dated_reports, ["report_id"])
        .groupBy("report_day")
        .agg(*regression_aggregates("salary", "salary_estimate"))
        .selectExpr("report_day", "n_rows AS n_reports", "mse", "rmse", "mae")
    )
    return publish_complete_aggregate(
        daily_errors, OutputFolder.at(spark, output_dir), "daily_errors", pace
    )

"""Jobs that encode categorical columns as numeric model features."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.encoding import OneHotEncoder, OrdinalEncoder, RareEncoder
from tabwright.operators.indicators import IndicatorIndexer
from tabwright.operators.labels import with_label_codes
from tabwright.operators.steps import Chain
from tabwright.sources.outputs import publish
from tabwright.sources.tables import read_table

# Scouting grades, ordered from worst to best.
GRADES = ("poor", "fair", "average", "good", "excellent")


def ordinal_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode scouting grades from worst to best.

    Publishes a ``quarantine`` table of reports with a missing or unrecognized grade.
    """
    reports = read_table(spark, data_dir, "scout_reports")
    encoded_df, rejected_df = OrdinalEncoder("grade", "grade_code", list(GRADES)).split(
        reports
    )
    with publish(spark, output_dir) as output:
        output.write("quarantine", rejected_df)
    return encoded_df.select("report_id", "grade", "grade_code")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the league, division and agency columns, assigning codes in sorted order."""
    columns = ["league", "division", "new_league", "agency"]
    seasons = read_table(spark, data_dir, "player_seasons").select(
        "record_id", *columns
    )
    return with_label_codes(seasons, columns).drop(*columns)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode leagues, division and position, dropping the first category of each.

    Returns the active indicators. Publishes the wide table as ``encoded_seasons``. Indicators after
    the first 1,000 go into ``encoded_seasons_1``, ``encoded_seasons_2``, ... keyed by ``record_id``.
    """
    seasons = read_table(spark, data_dir, "player_seasons")
    indexer = IndicatorIndexer.fit(
        seasons, ["league", "division", "new_league", "field_position"]
    )
    with publish(spark, output_dir) as output:
        for index, table in enumerate(indexer.tables(seasons, "record_id")):
            output.write(
                f"encoded_seasons_{index}" if index else "encoded_seasons", table
            )
    return indexer.ones(seasons, "record_id")


def rare_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """In every string column, replace values that occur in under 1% of rows with ``Rare``."""
    seasons = read_table(spark, data_dir, "player_seasons")
    encoder = RareEncoder.fit(seasons, min_share=0.01)
    return encoder.transform(seasons).select("record_id", *encoder.frequent)


def encode_new_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode updates with encoders fitted on historical data, mapping unseen values to ``Rare``.

    Returns each update's category and indicator per column. Publishes the ``encoders`` and the wide
    table ``encoded_updates``.
    """
    columns = ["division", "field_position", "agency"]
    recipe = [
        RareEncoder.estimator(columns=columns, min_share=0.01),
        OneHotEncoder.estimator(columns=columns, flag_gaps=True),
    ]
    fitted_chain = Chain.fit(read_table(spark, data_dir, "player_seasons"), recipe)
    updates = read_table(spark, data_dir, "season_updates")
    with publish(spark, output_dir) as output:
        encoders = output.save("encoders", fitted_chain)
        output.write("encoded_updates", encoders.transform(updates.distinct()))
    rare_encoder, one_hot_encoder = encoders.steps
    rare_encoded_df = (
        rare_encoder.transform(updates).select("update_id", *columns).distinct()
    )
    return one_hot_encoder.set_indicators(rare_encoded_df, keep=["update_id"]).drop(
        "indicator_no"
    )

"""Jobs that evaluate scout predictions against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabwright.models import metrics
from tabwright.session import checkpoint_to_parquet
from tabwright.sources.tables import read_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 for the salary predictions."""
    reports = read_table(spark, data_dir, "scout_reports")
    return metrics.regression_scores(reports, "salary", "salary_estimate")


def prediction_fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted salary on actual salary to check for shrinkage toward the mean."""
    reports = read_table(spark, data_dir, "scout_reports")
    return metrics.fit_line(reports, "salary", "salary_estimate")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for all-star picks."""
    reports = read_table(spark, data_dir, "scout_reports")
    scores = metrics.classification_scores(reports, "all_star", "star_pick")
    return scores.withColumnsRenamed(
        {"precision": "pos_precision", "recall": "pos_recall"}
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the predicted all-star probabilities."""
    reports = read_table(spark, data_dir, "scout_reports")
    return metrics.area_under_roc(reports, "all_star", "star_chance")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-star ROC AUC to within 0.001 without ranking every probability."""
    reports = read_table(spark, data_dir, "scout_reports")
    return metrics.estimate_area_under_roc(
        reports, "all_star", "star_chance", tolerance=0.001
    )


def scout_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, F1 and AUC per scout after deduplicating the reports."""
    reports = checkpoint_to_parquet(
        read_table(spark, data_dir, "scout_reports")
        .filter("scout_id IS NOT NULL")
        .drop("record_id", "written_at", "grade", "remarks")
        .distinct()
    )
    scores = reports.groupBy("scout_id").agg(
        count("*").alias("n_reports"),
        *metrics.regression_aggregates("salary", "salary_estimate"),
        *metrics.classification_aggregates("all_star", "star_pick"),
    )
    auc_by_scout = metrics.area_under_roc(
        reports, "all_star", "star_chance", by=["scout_id"]
    )
    scorecards = scores.join(auc_by_scout, "scout_id")
    return scorecards.select("scout_id", "n_reports", "rmse", "mae", "f1", "auc")

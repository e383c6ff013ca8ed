"""DuckDB reference queries for the scoring jobs."""

from tabwright.plans.common_sql import finite

_SALARY_ESTIMATE_PAIRS = """(
    SELECT salary AS x, salary_estimate AS y FROM scout_reports WHERE isfinite(x) AND isfinite(y)
)"""

_CONFUSION_COUNTS = """
    count(*) FILTER (all_star = 1 AND star_pick = 1) AS tp,
    count(*) FILTER (all_star = 0 AND star_pick = 1) AS fp,
    count(*) FILTER (all_star = 1 AND star_pick = 0) AS fn,
    count(*) FILTER (all_star = 0 AND star_pick = 0) AS tn
"""

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"

# Compute AUC from the Mann-Whitney U statistic, using the mid-ranks of the positive class.
_AUC_AGGS = """
    count(*) FILTER (all_star = 1) AS n_positive, count(*) FILTER (all_star = 0) AS n_negative,
    (sum(mid_rank * all_star) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
"""


def _mid_rank_sql(table: str, partition_by: str) -> str:
    return f"""(
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM {table}
        WHERE all_star IN (0, 1) AND isfinite(star_chance)
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY star_chance)
    )"""


REGRESSION_SCORES = f"""
    SELECT count(*) AS n_rows, avg((x - y) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(x - y)) AS mae,
        CASE WHEN min(x) < max(x) THEN 1 - mse / var_pop(x) WHEN n_rows > 1 THEN (mse = 0)::INT END
            AS r2
    FROM {_SALARY_ESTIMATE_PAIRS}
"""

FIT_LINE = f"""
    SELECT count(*) AS n_rows, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM {_SALARY_ESTIMATE_PAIRS}
"""

CLASSIFICATION_SCORES = f"""
    SELECT {_CONFUSION_COUNTS},
        coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS pos_precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS pos_recall,
        {_F1}
    FROM scout_reports
"""

ROC_AUC = f"SELECT {_AUC_AGGS} FROM {_mid_rank_sql('scout_reports', 'true')}"

SCORECARDS = f"""
    WITH reports AS (
        SELECT DISTINCT *, {finite("salary")} - {finite("salary_estimate")} AS e
        FROM scout_reports WHERE scout_id IS NOT NULL
    ), scores AS (
        SELECT scout_id, count(*) AS n_reports, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
            {_CONFUSION_COUNTS}
        FROM reports GROUP BY scout_id
    ), areas AS (SELECT scout_id, {_AUC_AGGS} FROM {_mid_rank_sql("reports", "scout_id")} GROUP BY scout_id)
    SELECT scout_id, n_reports, rmse, mae, {_F1}, auc FROM scores LEFT JOIN areas USING (scout_id)
"""

"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from tabwright.plans.common_sql import finite, unpivot_sql
from tabwright.plans.ingest_sql import MERGED_SEASONS
from tabwright.plans.outliers_sql import COLUMN_LIMITS
from tabwright.sources.tables import COUNT_AND_SALARY_COLUMNS

_UPDATE_VALUES = unpivot_sql(
    "(SELECT DISTINCT ON (update_id) * FROM season_updates)",
    COUNT_AND_SALARY_COLUMNS,
    keep="update_id, record_id",
)

UPDATE_PROFILE = f"""
    SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_null, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
    FROM {_UPDATE_VALUES} GROUP BY column_name
"""

CURRENT_SALARY_BY_CLUB = f"""
    SELECT club_id, count(*) AS n_rows, count({finite("salary")}) AS n_salaries,
        avg({finite("salary")}) AS salary_mean
    FROM ({MERGED_SEASONS}) WHERE club_id IS NOT NULL GROUP BY club_id
"""

OUTLIER_ALERTS = f"""
    SELECT update_id, column_name, record_id, x AS observed, low_limit, up_limit
    FROM {_UPDATE_VALUES} JOIN {COLUMN_LIMITS} USING (column_name)
    WHERE x NOT BETWEEN low_limit AND up_limit
"""

DAILY_ERRORS = """
    SELECT make_timestamp(epoch_us(written_at))::DATE AS report_day, count(*) AS n_reports,
        avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae
    FROM (SELECT DISTINCT *, salary - salary_estimate AS e FROM scout_reports)
    WHERE written_at IS NOT NULL AND isfinite(salary) AND isfinite(salary_estimate)
    GROUP BY report_day
"""

"""DuckDB reference queries for the missing-value jobs."""

from tabwright.plans.common_sql import (
    MEASURES,
    RECORD_COLUMNS,
    SEASONS,
    column_stats_sql,
    each,
    finite,
    unpivot_sql,
)
from tabwright.sources.tables import SEASON_COLUMNS

MISSING_VALUE_SUMMARY = f"""
    SELECT column_name, column_no, n_null AS n_missing,
        round_even(10000 * n_null / n_rows, 0) / 100 AS pct,
        (row_number() OVER (ORDER BY n_null DESC, column_no))::INT AS place
    FROM {column_stats_sql("batting_splits")} WHERE n_null > 0
"""

MISSING_FLAGS = f"""
    SELECT record_id, {each(SEASON_COLUMNS, "({0} IS NULL)::INT AS {0}_na_flag")} FROM {SEASONS}
"""

SALARY_BY_MISSINGNESS = f"""
    SELECT column_name, x AS na_flag, count(salary) AS n_salaries, avg(salary) AS salary_mean
    FROM {unpivot_sql(SEASONS, RECORD_COLUMNS, "salary", "({} IS NULL)::INT".format)}
    GROUP BY column_name, x QUALIFY max(x) OVER (PARTITION BY column_name) = 1
"""

_MEAN_IMPUTE_TEMPLATE = (
    f"coalesce({finite('{0}')}, avg({finite('{0}')}) OVER ()) AS {{0}}"
)

IMPUTED_MEASURES = (
    f"SELECT record_id, {each(MEASURES, _MEAN_IMPUTE_TEMPLATE)} FROM batting_splits"
)

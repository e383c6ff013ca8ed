"""DuckDB reference queries for the category and group jobs."""

from tabwright.plans.common_sql import SEASON_VALUES, SEASONS, unpivot_sql
from tabwright.sources.tables import CATEGORICAL_COLUMNS, COUNT_COLUMNS

_LABELS = unpivot_sql(
    SEASONS,
    [*CATEGORICAL_COLUMNS, *COUNT_COLUMNS, "season", "all_star"],
    "salary",
    "{}::VARCHAR".format,
)
_CATEGORY_COUNTS = f"""(
    SELECT column_name, x AS category, count(*) OVER (PARTITION BY column_name) AS n_categories,
        count(*) AS n_rows, n_rows / (SELECT count(*) FROM player_seasons) AS ratio,
        avg(salary) AS salary_mean
    FROM {_LABELS} WHERE x IS NOT NULL GROUP BY column_name, x
)"""

CATEGORY_SUMMARY = f"""
    SELECT column_name, category, n_rows, 100 * ratio AS pct,
        (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category))::INT AS place
    FROM {_CATEGORY_COUNTS} WHERE n_categories <= if(column_name IN {CATEGORICAL_COLUMNS}, 20, 9)
"""

RARE_ANALYSIS = f"FROM {_CATEGORY_COUNTS} WHERE column_name IN {CATEGORICAL_COLUMNS}"

SALARY_BY_CLUB = f"""
    SELECT club_id, count(*) AS n_rows, count(salary) AS n_salaries, avg(salary) AS salary_mean
    FROM {SEASONS} WHERE club_id IS NOT NULL GROUP BY ALL
"""

SALARY_BY_VALUE = f"""
    SELECT column_name, x AS column_value, avg(salary) AS salary_mean
    FROM {SEASON_VALUES} WHERE x IS NOT NULL GROUP BY ALL
"""

FEATURE_MEANS = f"""
    SELECT all_star, column_name, avg(x) AS feature_mean
    FROM {SEASON_VALUES} WHERE all_star IS NOT NULL GROUP BY ALL
"""

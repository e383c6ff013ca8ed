"""DuckDB reference queries for the outlier jobs."""

from tabwright.plans.common_sql import (
    SALARY_LIMITS,
    SEASON_VALUES,
    SEASONS,
    SPLIT_VALUES,
    clip_sql,
    each,
    finite,
    limits,
)
from tabwright.sources.tables import COUNT_AND_SALARY_COLUMNS

_DEFAULT_LIMITS = f"(SELECT {limits('salary', 0.5, 0.95)} FROM {SEASONS})"

COLUMN_LIMITS = (
    f"(SELECT column_name, {limits('x', 0.5, 0.95)} FROM {SEASON_VALUES} GROUP BY ALL)"
)

MEASURE_LIMITS = f"""
    SELECT column_name, {limits("x", 0.5, 0.95)},
        (min(x) < low_limit OR max(x) > up_limit) IS TRUE AS has_outliers
    FROM {SPLIT_VALUES} GROUP BY column_name
"""

LIMIT_PRESETS = f"""
    WITH presets AS (
        SELECT 'default' AS preset, * FROM {_DEFAULT_LIMITS}
        UNION ALL SELECT 'narrow', {limits("salary", 0.72, 0.83)} FROM {SEASONS}
        UNION ALL SELECT 'quartile', * FROM {SALARY_LIMITS}
    )
    SELECT presets.*, count(*) FILTER (salary < low_limit) AS n_below,
        count(*) FILTER (salary > up_limit) AS n_above
    FROM presets, {SEASONS} GROUP BY ALL
"""

OUTLIER_ROWS = f"""
    SELECT s.*, count(*) OVER () <= 10 OR row_number() OVER (ORDER BY record_id) <= 5 AS in_preview
    FROM {SEASONS} s, {_DEFAULT_LIMITS} WHERE salary NOT BETWEEN low_limit AND up_limit
"""

INLIER_ROWS = f"""
    SELECT s.* FROM {SEASONS} s, {_DEFAULT_LIMITS}
    WHERE salary IS NULL OR salary BETWEEN low_limit AND up_limit
"""

CAPPED_VALUES = f"""
    SELECT record_id, {each(COUNT_AND_SALARY_COLUMNS, "max(capped) FILTER (column_name = '{0}') AS {0}")}
    FROM (
        SELECT record_id, column_name, {clip_sql("x")} AS capped
        FROM {SEASON_VALUES} JOIN {COLUMN_LIMITS} USING (column_name)
    )
    GROUP BY record_id
"""

WINSORIZED_SALARY = f"""
    SELECT record_id, {clip_sql("s.salary")} AS salary,
        (s.salary NOT BETWEEN low_limit AND up_limit) IS TRUE AS was_clipped
    FROM {SEASONS} s, {SALARY_LIMITS}
"""

_TRIM_STEP_CTES = ", ".join(f"""
    limits_{step} AS MATERIALIZED (SELECT {limits(f"{column}::DOUBLE", 0.5, 0.95)} FROM left_{step - 1}),
    left_{step} AS MATERIALIZED (
        SELECT s.* FROM left_{step - 1} s, limits_{step}
        WHERE {column} IS NULL OR {column} BETWEEN low_limit AND up_limit
    )""" for step, column in enumerate(COUNT_AND_SALARY_COLUMNS, start=1))

SEQUENTIAL_TRIM_LOG = f"WITH left_0 AS {SEASONS}, {_TRIM_STEP_CTES}" + " UNION ALL ".join(
    f"""
    SELECT {step} AS step_no, '{column}' AS column_name, low_limit, up_limit,
        (SELECT count(*) FROM left_{step - 1}) - n_left AS n_removed, n_left
    FROM limits_{step}, (SELECT count(*) AS n_left FROM left_{step})
    """ for step, column in enumerate(COUNT_AND_SALARY_COLUMNS, start=1)
)

CLUB_OUTLIERS = f"""
    WITH clubs AS (SELECT club_id, {limits("salary", 0.25, 0.75)} FROM {SEASONS} GROUP BY ALL)
    SELECT club_id, count(salary) AS n_salaries, low_limit, up_limit,
        count(*) FILTER (salary NOT BETWEEN low_limit AND up_limit) AS n_outliers,
        avg({clip_sql("salary")}) AS capped_mean
    FROM {SEASONS} JOIN clubs USING (club_id) GROUP BY club_id, low_limit, up_limit
"""

CAPPED_EVENT_MEANS = f"""
    WITH amounts AS (SELECT event_type, {finite("value")} AS x FROM events)
    SELECT event_type, count(*) AS n_rows,
        count(*) FILTER (x NOT BETWEEN low_limit AND up_limit) AS n_outliers,
        avg({clip_sql("x")}) AS capped_mean
    FROM amounts, (SELECT {limits("x", 0.25, 0.75, floored=True)} FROM amounts)
    WHERE event_type IS NOT NULL GROUP BY event_type
"""

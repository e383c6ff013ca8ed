"""DuckDB reference queries for the correlation jobs."""

from tabwright.plans.common_sql import SPLIT_VALUES, cleaned, pearson_sql, unpivot_sql
from tabwright.sources.tables import COUNT_COLUMNS

_PAIRWISE_CORRELATIONS = f"""(
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
        {pearson_sql("a.x", "b.x")} AS correlation, a.column_no < b.column_no AS a_is_earlier
    FROM {SPLIT_VALUES} a JOIN {SPLIT_VALUES} b USING (record_id) GROUP BY ALL
)"""

SALARY_CORRELATIONS = f"""
    SELECT column_name, count(x + pay) AS n_pairs, {pearson_sql("x", "pay")} AS correlation,
        (abs(correlation) > 0.6) IS TRUE AS is_high
    FROM {SPLIT_VALUES} WHERE column_name != 'salary' GROUP BY column_name
"""

CLEANED_SALARY_CORRELATIONS = f"""
    WITH seasons AS MATERIALIZED {cleaned("player_seasons")}
    SELECT column_name, {pearson_sql("x", "salary")} AS correlation,
        (abs(correlation) > 0.6) IS TRUE AS is_high
    FROM {unpivot_sql("seasons", COUNT_COLUMNS, keep="salary")} GROUP BY column_name
"""

CORRELATION_MATRIX = f"SELECT * EXCLUDE (a_is_earlier) FROM {_PAIRWISE_CORRELATIONS}"

REDUNDANT_COLUMNS = f"""
    SELECT column_b AS column_name, count(*)::INT AS n_partners,
        max(abs(correlation)) AS max_abs_correlation
    FROM {_PAIRWISE_CORRELATIONS} WHERE a_is_earlier AND abs(correlation) > 0.9 GROUP BY ALL
"""

"""DuckDB reference queries for the profiling jobs."""

from collections.abc import Sequence

from tabwright.plans.common_sql import (
    SEASON_VALUES,
    SEASONS,
    SPLIT_VALUES,
    column_stats_sql,
)

SUMMARY_PERCENTAGES = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)


def summary_stats_sql(percentiles: Sequence[int]) -> str:
    """Return SQL aggregates for the mean, standard deviation, min, percentiles and max of ``x``."""
    quantile_exprs = ", ".join(
        f"quantile_cont(x, {pct / 100}) AS p{pct}" for pct in percentiles
    )
    return f"""avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, {quantile_exprs}, max(x) AS max_value"""


def _histograms_sql(source_sql: str, n_bins: int) -> str:
    return f"""
        WITH present AS (FROM {source_sql} WHERE x IS NOT NULL),
        ends AS (
            SELECT column_name, if(min(x) = max(x), 0.5, 0) AS pad,
                min(x) - pad AS lo, max(x) + pad AS hi
            FROM present GROUP BY column_name
        ), binned AS (
            SELECT column_name, x,
                if(lo = hi, {n_bins // 2}, floor((x - lo) * {n_bins} / (hi - lo))) AS position,
                least(position, {n_bins - 1})::INT AS bin_no
            FROM present JOIN ends USING (column_name)
        )
        SELECT column_name, bin_no::INT AS bin_no,
            lo + bin_no * (hi - lo) / {n_bins} AS bin_low,
            lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_high,
            count(x) AS n_rows
        FROM (FROM ends, range({n_bins}) bins(bin_no)) LEFT JOIN binned USING (column_name, bin_no)
        GROUP BY ALL
    """


def _salary_histogram_sql(value_expr: str, n_bins: int) -> str:
    source_sql = f"(SELECT 'salary' AS column_name, {value_expr} AS x FROM {SEASONS})"
    return (
        f"SELECT * EXCLUDE (column_name) FROM ({_histograms_sql(source_sql, n_bins)})"
    )


TABLE_PROFILE = f"""
    SELECT * REPLACE (if(data_type LIKE '%<%', NULL, n_distinct) AS n_distinct)
    FROM {column_stats_sql("batting_splits")} LEFT JOIN (
        SELECT column_name, {summary_stats_sql([5, 25, 50, 75, 95, 99])} FROM {SPLIT_VALUES} GROUP BY ALL
    ) USING (column_name)
"""

SCHEMA_INFO = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, column_no, data_type, n_rows,
        (count(*) OVER ())::INT AS n_columns, n_null, n_rows - n_null AS n_non_null
    FROM {column_stats_sql(table)}
    """ for table in ("player_seasons", "season_updates", "scout_reports"))

DISTINCT_COUNTS = (
    f"SELECT column_name, n_distinct FROM {column_stats_sql('player_seasons')}"
)

COLUMN_ROLES = f"""
    SELECT column_name,
        CASE
            WHEN regexp_matches(data_type, '^(timestamp|array|struct)') THEN 'other'
            WHEN data_type = 'string' THEN if(n_distinct <= 20, 'categorical', 'high_cardinality')
            ELSE if(n_distinct < 10, 'numeric_categorical', 'numeric')
        END AS column_role,
        column_role LIKE '%categorical' AS is_categorical,
        (count(*) OVER (PARTITION BY column_role))::INT AS n_in_role
    FROM {column_stats_sql("batting_splits")}
"""

HEAD_AND_TAIL = """
    (SELECT 'head' AS side, * FROM player_seasons ORDER BY record_id LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM player_seasons ORDER BY record_id DESC LIMIT 5)
"""

NUMERIC_SUMMARY = f"""
    SELECT column_name, count(x) AS n_values, {summary_stats_sql(SUMMARY_PERCENTAGES)}
    FROM {SEASON_VALUES} GROUP BY ALL
"""

QUANTILE_TABLE = f"""
    SELECT column_name, unnest([0, 5, 25, 50, 75, 95, 99, 100]) AS pct, count(x) AS n_values,
        unnest(quantile_cont(x, [0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1])) AS quantile
    FROM {SEASON_VALUES} GROUP BY column_name
"""

SALARY_HISTOGRAM = _salary_histogram_sql("salary", 100)

LOG_SALARY_HISTOGRAM = _salary_histogram_sql(
    "CASE WHEN salary > -1 THEN ln(1 + salary) END", 50
)

MEASURE_HISTOGRAMS = _histograms_sql(SPLIT_VALUES, 20)

BOX_PLOTS = f"""
    WITH boxes AS (
        SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
            quantile_cont(x, 0.75) AS q3
        FROM {SEASON_VALUES} GROUP BY ALL
    ), whiskers AS (
        SELECT column_name, q1, q2, q3,
            least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS low_whisker,
            greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS high_whisker
        FROM boxes JOIN {SEASON_VALUES} USING (column_name) GROUP BY column_name, q1, q2, q3
    )
    SELECT whiskers.*, count(*) FILTER (x < low_whisker) AS n_below,
        count(*) FILTER (x > high_whisker) AS n_above
    FROM whiskers JOIN {SEASON_VALUES} USING (column_name) GROUP BY ALL
"""

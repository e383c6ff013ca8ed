"""DuckDB SQL helpers shared by the ``_sql`` modules. Each table is a view of the same name."""

from collections.abc import Callable, Sequence

from tabwright.sources.tables import (
    COUNT_COLUMNS,
    COUNT_AND_SALARY_COLUMNS,
    ID_COLUMNS,
    SEASON_COLUMNS,
    SPLIT_COUNT_COLUMNS,
)

RECORD_COLUMNS = (
    *ID_COLUMNS,
    "season",
    *SEASON_COLUMNS,
    "field_position",
    "agency",
    "all_star",
)
MEASURES = (
    *SPLIT_COUNT_COLUMNS,
    "exit_speed_mph",
    "exit_speed_kmh",
    "launch_angle",
    "soft_contact_pct",
    "sprint_speed",
    "fielding_value",
    "bat_speed",
    "scheduled_games",
    "lineup_slot",
    "fitness_score",
    "bonus",
    "salary",
)


def finite(name: str) -> str:
    """Return SQL that casts a column to double, replacing NaN and infinity with null."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE + 0 END"


def each(columns: Sequence[str], template: str) -> str:
    """Build a select list by substituting each column name for ``{0}`` in the template."""
    return ", ".join(template.format(name) for name in columns)


def unpivot_sql(
    table: str,
    columns: Sequence[str],
    keep: str = "",
    value: Callable[[str], str] = finite,
) -> str:
    """Return SQL that unpivots columns to ``column_name``, ``column_no``, ``x`` and ``keep``."""
    selects = (
        f"SELECT '{name}' AS column_name, {position} AS column_no, {value(name)} AS x, {keep} "
        f"FROM {table}"
        for position, name in enumerate(columns, start=1)
    )
    return f"({' UNION ALL '.join(selects)})"


def column_stats_sql(table: str) -> str:
    """Return SQL for each column's position, Spark type name, and row, null and distinct counts."""
    return f"""(
        WITH cells AS (
            FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
            UNPIVOT (x FOR column_name IN (COLUMNS(*)))
        )
        SELECT name AS column_name, (cid + 1)::INT AS column_no,
            CASE type
                WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER[]' THEN 'array<int>'
                WHEN 'STRUCT(kind VARCHAR, firmware INTEGER)'
                THEN 'struct<kind:string,firmware:int>'
                ELSE lower(type)
            END AS data_type,
            n_rows, n_rows - count(x) AS n_null,
            count(DISTINCT if(type = 'DOUBLE' AND x = '-0.0', '0.0', x)) AS n_distinct
        FROM (FROM pragma_table_info('{table}'), (SELECT count(*) AS n_rows FROM {table}))
        LEFT JOIN cells
            ON name = column_name AND (type != 'DOUBLE' OR isfinite(try_cast(x AS DOUBLE)))
        GROUP BY name, cid, type, n_rows
    )"""


def limits(value: str, lower: float, upper: float, floored: bool = False) -> str:
    """Return SQL aggregates for the outlier bounds ``low_limit`` and ``up_limit``."""
    q_low = f"quantile_cont({value}, {lower})"
    q_high = f"quantile_cont({value}, {upper})"
    lower_bound = f"{q_low} - 1.5 * ({q_high} - {q_low})"
    lower_bound = f"if({lower_bound} < 0, 0, {lower_bound})" if floored else lower_bound
    return (
        f"{lower_bound} AS low_limit, {q_high} + 1.5 * ({q_high} - {q_low}) AS up_limit"
    )


def clip_sql(value: str) -> str:
    """Return SQL that clips a value to the range from ``low_limit`` to ``up_limit``."""
    return (
        f"if({value} < low_limit, low_limit, if({value} > up_limit, up_limit, {value}))"
    )


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for Pearson correlation, null if either column is constant over non-null pairs."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {pair_filter} < max({col}) {pair_filter}" for col in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


SEASONS = f"(SELECT * REPLACE ({finite('salary')} AS salary) FROM player_seasons)"
SEASON_VALUES = unpivot_sql(
    SEASONS, COUNT_AND_SALARY_COLUMNS, keep="record_id, salary, all_star"
)
SPLIT_VALUES = unpivot_sql(
    "batting_splits", MEASURES, keep=f"record_id, {finite('salary')} AS pay"
)
SALARY_LIMITS = f"(SELECT {limits('salary', 0.25, 0.75, floored=True)} FROM {SEASONS})"
STAT_PRODUCT_EXPR = "hm_run::DOUBLE * walks * c_hm_run * put_outs"


def cleaned(table: str) -> str:
    """Return SQL that clips salaries and imputes missing values using season table statistics."""
    imputed_counts = each(
        COUNT_COLUMNS, f"coalesce({{0}}, (SELECT avg({{0}}) FROM {SEASONS})) AS {{0}}"
    )
    mean_salary = f"(SELECT avg({clip_sql('salary')}) FROM {SEASONS}, {SALARY_LIMITS})"
    salary = f"coalesce({clip_sql(finite('salary'))}, {mean_salary})"
    return f"""(
        SELECT t.* REPLACE ({imputed_counts}, {salary} AS salary)
        FROM {table} t, {SALARY_LIMITS}
    )"""

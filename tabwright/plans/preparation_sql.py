"""DuckDB reference queries for the preprocessing jobs."""

from tabwright.plans.common_sql import (
    STAT_PRODUCT_EXPR,
    SPLIT_VALUES,
    cleaned,
    clip_sql,
    column_stats_sql,
    each,
    limits,
    pearson_sql,
)
from tabwright.plans.features_sql import SALARY_RANKS, tier
from tabwright.plans.recipes import NUMERIC_FEATURES
from tabwright.sources.tables import COUNT_AND_SALARY_COLUMNS, SEASON_COLUMNS

_SCALE_PARAMS_TEMPLATE = (
    "if(count(DISTINCT {0}) >= 10, [avg({0}), stddev_pop({0})], [0, 1]) AS {0}_scale"
)


def _prepared_features_sql(table: str, columns: tuple[str, ...]) -> str:
    derived_select = f"SELECT *, hm_run / nullif(at_bat, 0) AS hm_run_ratio, {STAT_PRODUCT_EXPR} AS stat_product"
    return f"""
        WITH history AS MATERIALIZED ({derived_select} FROM {cleaned("player_seasons")}),
        binned AS (
            SELECT {", ".join(columns)}, hm_run_ratio, stat_product, {tier("history")} AS tier
            FROM ({derived_select} FROM {cleaned(table)})
        )
        SELECT binned.* REPLACE ({each(NUMERIC_FEATURES, "({0} - {0}_scale[1]) / {0}_scale[2] AS {0}")})
        FROM binned, (SELECT {each(NUMERIC_FEATURES, _SCALE_PARAMS_TEMPLATE)} FROM history)
    """


CLEANED_SEASONS = f"""
    SELECT record_id, row_no, {each(SEASON_COLUMNS, "s.{0}")}
    FROM {cleaned("player_seasons")} s JOIN ({SALARY_RANKS}) USING (record_id)
"""

PREPARED_SEASONS = _prepared_features_sql(
    "player_seasons", ("record_id", *SEASON_COLUMNS)
)

PREPARED_UPDATES = _prepared_features_sql(
    "(SELECT DISTINCT * FROM season_updates)", ("update_id", *COUNT_AND_SALARY_COLUMNS)
)

FEATURES_BY_ROLE = f"""
    WITH facts AS (
        FROM {column_stats_sql("batting_splits")}
        WHERE column_name NOT IN ('record_id', 'salary')
            AND NOT regexp_matches(data_type, '^(timestamp|array|struct)')
    ),
    numbers AS (FROM {SPLIT_VALUES} JOIN facts USING (column_name) WHERE n_distinct >= 10),
    filled AS MATERIALIZED (
        SELECT record_id, column_name, column_no,
            coalesce({clip_sql("x")}, avg({clip_sql("x")}) OVER (PARTITION BY column_name)) AS x
        FROM numbers
        JOIN (SELECT column_name, {limits("x", 0.5, 0.95)} FROM numbers GROUP BY ALL)
            USING (column_name)
    ), redundant AS (
        SELECT b.column_name FROM filled a JOIN filled b USING (record_id)
        WHERE a.column_no < b.column_no
        GROUP BY a.column_name, b.column_name HAVING abs({pearson_sql("a.x", "b.x")}) > 0.9
    ), labels AS (
        FROM (
            FROM (SELECT record_id AS id, COLUMNS(*)::VARCHAR FROM batting_splits)
            UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))
        ) JOIN facts USING (column_name)
        WHERE n_distinct <= if(data_type = 'string', 20, 9)
    ), indicators AS (
        SELECT column_name, x AS category FROM labels WHERE x IS NOT NULL
        GROUP BY column_name, data_type, x
        QUALIFY 1 < row_number() OVER (
            PARTITION BY column_name ORDER BY if(data_type = 'string', 0, try_cast(x AS DOUBLE)), x
        )
    )
    SELECT record_id, column_name AS feature,
        if(min(x) OVER w < max(x) OVER w, (x - avg(x) OVER w) / stddev_pop(x) OVER w, 0)
            AS feature_value
    FROM filled ANTI JOIN redundant USING (column_name) WINDOW w AS (PARTITION BY column_name)
    UNION ALL
    SELECT id, column_name || '_' || category, (x IS NOT DISTINCT FROM category)::DOUBLE
    FROM labels JOIN indicators USING (column_name)
"""

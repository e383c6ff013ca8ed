"""DuckDB reference queries for the encoding jobs."""

from tabwright.plans.common_sql import each, unpivot_sql
from tabwright.sources.tables import CATEGORICAL_COLUMNS

GRADE_CODES = """
    SELECT report_id, grade,
        list_position(['poor', 'fair', 'average', 'good', 'excellent'], grade) - 1 AS grade_code
    FROM scout_reports WHERE grade_code >= 0
"""

_LABEL_CODE_TEMPLATE = "if({0} IS NULL, NULL, dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1) AS new_{0}_num"

LABEL_CODES = f"""
    SELECT record_id, {each(["league", "division", "new_league", "agency"], _LABEL_CODE_TEMPLATE)}
    FROM player_seasons
"""

_ONE_HOT_COLUMNS = ("league", "division", "new_league", "field_position")

ACTIVE_INDICATORS = f"""
    WITH cells AS {unpivot_sql("player_seasons", _ONE_HOT_COLUMNS, "record_id", str)},
    kept AS (
        SELECT column_no, x FROM cells WHERE x IS NOT NULL GROUP BY column_no, x
        QUALIFY x > min(x) OVER (PARTITION BY column_no)
    )
    SELECT record_id, (dense_rank() OVER (ORDER BY column_no, x) - 1)::INT AS indicator_no,
        column_name || '_' || x AS indicator_name
    FROM cells JOIN kept USING (column_no, x)
"""

_RARE_ENCODING_TEMPLATE = """
    if({0} IS NULL OR 100 * count(*) OVER (PARTITION BY {0}) >= count(*) OVER (), {0}, 'Rare')
    AS {0}
"""

RARE_ENCODED_CATEGORIES = f"SELECT record_id, {each(CATEGORICAL_COLUMNS, _RARE_ENCODING_TEMPLATE)} FROM player_seasons"

_FITTED_COLUMNS = ("division", "field_position", "agency")

ENCODED_UPDATES = f"""
    WITH seen AS (
        SELECT column_name, x,
            if(100 * count(*) >= (SELECT count(*) FROM player_seasons), x, 'Rare') AS category
        FROM {unpivot_sql("player_seasons", _FITTED_COLUMNS, value=str)}
        WHERE x IS NOT NULL GROUP BY column_name, x
    ), indicators AS (
        SELECT column_name, category, column_name || '_' || category AS name FROM seen
        GROUP BY column_name, category
        QUALIFY category > min(category) OVER (PARTITION BY column_name)
    ), updates AS (
        SELECT DISTINCT update_id, column_name,
            if(u.x IS NULL, NULL, coalesce(category, 'Rare')) AS category
        FROM {unpivot_sql("season_updates", _FITTED_COLUMNS, "update_id", str)} u
        LEFT JOIN seen USING (column_name, x)
    )
    SELECT updates.*, if(category IS NULL, column_name || '_nan', name) AS indicator_name
    FROM updates LEFT JOIN indicators USING (column_name, category)
"""

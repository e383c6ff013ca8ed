"""DuckDB reference queries for the feature engineering jobs."""

from tabwright.plans.common_sql import (
    MEASURES,
    STAT_PRODUCT_EXPR,
    SEASONS,
    each,
    finite,
)
from tabwright.plans.recipes import TIER_LABELS
from tabwright.sources.tables import COUNT_COLUMNS


def tier(table: str) -> str:
    """Return SQL for a row's bin index: the number of quintile edges below its ``stat_product``."""
    edges = (
        f"(SELECT quantile_cont(stat_product, 0.{p}) FROM {table})"
        for p in (2, 4, 6, 8)
    )
    return " + ".join(f"(stat_product > {edge})::INT" for edge in edges)


PREDICTORS_AND_TARGET = f"""
    SELECT record_id, {each(COUNT_COLUMNS, "{0}::DOUBLE AS {0}")}, salary AS target FROM {SEASONS}
"""

HOME_RUN_COLUMNS = """
    SELECT record_id, home_hm_run, away_hm_run, vs_left_hm_run, vs_right_hm_run,
        early_hm_run, late_hm_run
    FROM batting_splits
"""

DERIVED_FEATURES = f"""
    SELECT record_id, hm_run / nullif(at_bat, 0) AS hm_run_ratio, {STAT_PRODUCT_EXPR} AS stat_product
    FROM player_seasons
"""

SALARY_RANKS = f"""
    SELECT record_id, salary,
        row_number() OVER (ORDER BY salary NULLS LAST, record_id) - 1 AS row_no
    FROM {SEASONS}
"""

TIERS = f"""
    WITH products AS ({DERIVED_FEATURES})
    SELECT *, {list(TIER_LABELS)}[tier + 1] AS tier_label
    FROM (SELECT record_id, stat_product, {tier("products")} AS tier FROM products)
"""

_STANDARDIZE_TEMPLATE = """
    if(min({0}) OVER () < max({0}) OVER (),
        ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER (), {0} - {0}) AS {0}
"""

SCALED_MEASURES = f"""
    SELECT record_id, {each(MEASURES, _STANDARDIZE_TEMPLATE)}
    FROM (SELECT record_id, {each(MEASURES, finite("{0}") + " AS {0}")} FROM batting_splits)
"""

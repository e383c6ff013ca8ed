"""DuckDB SQL for the fold assignment."""

FOLDS = """
    SELECT record_id, (ntile(10) OVER (ORDER BY record_id) - 1)::INT AS plain_fold,
        if(all_star IS NULL, NULL, ntile(10) OVER in_class - 1)::INT AS stratified_fold
    FROM player_seasons WINDOW in_class AS (PARTITION BY all_star ORDER BY record_id)
"""

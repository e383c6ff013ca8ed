"""DuckDB reference queries for the ingestion jobs that read tables."""

FILE_SCHEMAS = r"""
    WITH records AS (
        SELECT file_id, string_split(line_text, ',') AS fields FROM season_lines
        WHERE len(fields) = 20 AND NOT starts_with(line_text, 'AtBat,')
    ), fields AS (
        SELECT file_id, field_no::INT AS field_no,
            if(fields[field_no] IN ('NA', 'N/A', ''), NULL, fields[field_no]) AS x
        FROM records, range(1, 21) numbers(field_no)
    )
    SELECT file_id, field_no,
        CASE
            WHEN bool_and(regexp_full_match(x, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN NOT bool_and(regexp_full_match(x, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'string'
            ELSE 'double'
        END AS inferred_type,
        count(x) AS n_values, count(*) - count(x) AS n_missing
    FROM fields GROUP BY file_id, field_no
"""

MERGED_SEASONS = """
    WITH winners AS (
        SELECT * EXCLUDE (update_id, changed_at, sent_at), update_id AS last_update_id
        FROM season_updates WHERE record_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY record_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
        )
    )
    FROM winners UNION ALL BY NAME FROM player_seasons ANTI JOIN winners USING (record_id)
"""

WITH pairs AS (
    SELECT feed_id, overwrite_schema, table_columns, file_path, item_name, file_columns
    FROM feed_configs
    JOIN catalog_objects ON object_name = lower(tgt_catalog || '.' || tgt_schema || '.' || tgt_table)
    JOIN landing_files USING (src_path)
    WHERE table_columns IS NOT NULL),
judged AS (
    SELECT *, [i FOR i IN generate_series(1, len(table_columns))
            IF table_columns[i].col_name IS DISTINCT FROM file_columns[i].col_name
            OR table_columns[i].col_type IS DISTINCT FROM file_columns[i].col_type][1] AS place,
        CASE WHEN lower(overwrite_schema) = 'true' THEN 'skipped' WHEN file_columns IS NULL THEN 'unknown'
            WHEN len(file_columns) < len(table_columns) THEN 'dropped'
            WHEN len(file_columns) > len(table_columns) THEN 'added'
            WHEN place IS NOT NULL THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM pairs)
SELECT feed_id, file_path, verdict,
    if(verdict = 'mismatch', table_columns[place].col_name, NULL) AS table_column,
    if(verdict = 'mismatch', file_columns[place].col_name, NULL) AS source_column
FROM judged

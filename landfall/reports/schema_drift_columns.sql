WITH pairs AS (
    SELECT feed_id, overwrite_schema, table_columns, file_path, item_name, file_columns
    FROM feed_configs
    JOIN catalog_objects ON object_name = lower(tgt_catalog || '.' || tgt_schema || '.' || tgt_table)
    JOIN landing_files USING (src_path)
    WHERE table_columns IS NOT NULL),
places AS (
    SELECT *, unnest(generate_series(1, greatest(len(table_columns), len(file_columns))))::INTEGER AS column_pos
    FROM pairs WHERE file_columns IS NOT NULL),
compared AS (
    SELECT item_name, feed_id, column_pos,
        table_columns[column_pos].col_name AS table_column, table_columns[column_pos].col_type AS table_type,
        file_columns[column_pos].col_name AS source_column, file_columns[column_pos].col_type AS source_type,
        CASE WHEN column_pos > len(file_columns) THEN 'dropped' WHEN column_pos > len(table_columns) THEN 'added'
            WHEN table_column IS DISTINCT FROM source_column THEN 'renamed'
            WHEN table_type IS DISTINCT FROM source_type THEN 'retyped' END AS status
    FROM places)
SELECT * EXCLUDE (item_name), count(*) AS file_count, min(item_name) AS first_item
FROM compared WHERE status IS NOT NULL GROUP BY ALL

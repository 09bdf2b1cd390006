WITH feeds AS (
    SELECT *, upper(src_table) AS table_name, lower(src_table) || '_2023-01-01T01:01:01.1644818Z' AS floor_name,
        coalesce((SELECT max(file_name) FROM load_log WHERE load_log.table_name = upper(src_table)), floor_name)
            AS checkpoint_name,
        coalesce(lower(read_max) = 'true', false) AS newest_only,
        coalesce(lower(src_format) = 'delta', false) AS is_table
    FROM feed_configs WHERE src_table IS NOT NULL),
chosen AS (
    SELECT feed_id, lower(tgt_catalog || '.' || tgt_schema || '.' || tgt_table) AS target_name, file_columns
    FROM feeds JOIN landing_files USING (src_path)
    WHERE src_table != '' AND tgt_catalog != '' AND tgt_schema != '' AND tgt_table != ''
        AND target_name NOT IN (SELECT object_name FROM catalog_objects)
        AND file_columns IS NOT NULL AND (newest_only OR item_name > checkpoint_name)
    QUALIFY row_number() OVER (
        PARTITION BY feed_id ORDER BY if(newest_only, item_name, '') DESC, item_name, file_path) = 1)
SELECT feed_id, generate_subscripts(file_columns, 1)::INTEGER AS column_pos, target_name,
    unnest(file_columns).col_name AS column_name, unnest(file_columns).col_type AS column_type
FROM chosen

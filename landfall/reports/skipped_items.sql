WITH feeds AS (
    SELECT *, upper(src_table) AS table_name, lower(src_table) || '_2023-01-01T01:01:01.1644818Z' AS floor_name,
        coalesce((SELECT max(file_name) FROM load_log WHERE load_log.table_name = upper(src_table)), floor_name)
            AS checkpoint_name,
        coalesce(lower(read_max) = 'true', false) AS newest_only,
        coalesce(lower(src_format) = 'delta', false) AS is_table
    FROM feed_configs WHERE src_table IS NOT NULL),
items AS (
    SELECT src_path, item_name, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
        max(modified_at) AS arrived_at
    FROM landing_files GROUP BY 1, 2)
SELECT feed_id, item_name, if(item_name <= floor_name, 'below_floor', 'overtaken') AS reason, arrived_at, total_bytes
FROM feeds JOIN items USING (src_path)
ANTI JOIN load_log ON load_log.table_name = feeds.table_name AND file_name = item_name
WHERE NOT newest_only AND NOT is_table AND item_name <= checkpoint_name

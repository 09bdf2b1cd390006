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
    FROM landing_files GROUP BY 1, 2),
steps AS (
    SELECT feed_id, 'snapshot' AS selection, NULL AS item_name,
        sum(file_count)::BIGINT AS file_count, sum(total_bytes)::BIGINT AS total_bytes
    FROM feeds JOIN items USING (src_path) WHERE newest_only AND is_table GROUP BY feed_id
    UNION ALL
    SELECT feed_id, 'newest', max(item_name), arg_max(file_count, item_name), arg_max(total_bytes, item_name)
    FROM feeds JOIN items USING (src_path) WHERE newest_only AND NOT is_table GROUP BY feed_id
    UNION ALL
    SELECT feed_id, 'incremental', item_name, file_count, total_bytes
    FROM feeds JOIN items USING (src_path) WHERE NOT newest_only AND NOT is_table AND item_name > checkpoint_name)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY item_name) AS load_order,
    selection, item_name, file_count, total_bytes
FROM steps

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
SELECT feed_id, count(item_name) AS pending_items, coalesce(sum(total_bytes), 0)::BIGINT AS pending_bytes,
    min(arrived_at) AS oldest_pending_at,
    (SELECT max(loaded_at) FROM load_log WHERE load_log.table_name = feeds.table_name) AS last_loaded_at
FROM feeds LEFT JOIN items ON items.src_path = feeds.src_path AND item_name > checkpoint_name
WHERE NOT newest_only AND NOT is_table
GROUP BY feed_id, feeds.table_name

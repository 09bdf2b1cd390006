WITH RECURSIVE feeds AS (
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
pending AS MATERIALIZED (
    SELECT feed_id, item_name, total_bytes, row_number() OVER (PARTITION BY feed_id ORDER BY item_name) AS place
    FROM feeds JOIN items USING (src_path) WHERE NOT newest_only AND NOT is_table AND item_name > checkpoint_name),
walk AS (
    SELECT *, 1::BIGINT AS run_no, total_bytes AS run_bytes FROM pending WHERE place = 1
    UNION ALL
    SELECT pending.*, run_no + (run_bytes + pending.total_bytes > 268435456)::BIGINT,
        if(run_bytes + pending.total_bytes > 268435456, 0, run_bytes) + pending.total_bytes
    FROM walk JOIN pending ON pending.feed_id = walk.feed_id AND pending.place = walk.place + 1)
SELECT feed_id, run_no, min(item_name) AS first_item, max(item_name) AS last_item,
    count(*) AS item_count, sum(total_bytes)::BIGINT AS total_bytes
FROM walk GROUP BY 1, 2

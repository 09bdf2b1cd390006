WITH loads AS (SELECT table_name, file_name, max(loaded_at) AS last_loaded_at FROM load_log GROUP BY ALL)
SELECT feed_id, item_name, last_loaded_at,
    max(modified_at) AS arrived_at, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM feed_configs
JOIN landing_files USING (src_path)
JOIN loads ON table_name = upper(src_table) AND file_name = item_name
GROUP BY feed_id, item_name, last_loaded_at
HAVING arrived_at > last_loaded_at

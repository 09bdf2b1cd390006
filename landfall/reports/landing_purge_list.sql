WITH items AS (
    SELECT src_path, item_name, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
        max(modified_at) AS arrived_at
    FROM landing_files GROUP BY 1, 2),
loaded AS (SELECT DISTINCT table_name, file_name FROM load_log WHERE loaded_at < TIMESTAMP '2024-01-20')
SELECT src_path, item_name, file_count, total_bytes
FROM (SELECT * FROM items QUALIFY item_name < max(item_name) OVER (PARTITION BY src_path))
JOIN feed_configs USING (src_path)
LEFT JOIN loaded ON table_name = upper(src_table) AND file_name = item_name
GROUP BY ALL HAVING count(file_name) = count(*)

SELECT feed_id, upper(src_table) AS table_name,
    coalesce(max(file_name), lower(src_table) || '_2023-01-01T01:01:01.1644818Z') AS checkpoint_name,
    max(file_name) IS NULL AS never_loaded
FROM feed_configs LEFT JOIN load_log ON load_log.table_name = upper(src_table)
GROUP BY feed_id, src_table

WITH feeds AS (
    SELECT *, lower(src_table) || '_' || (SELECT max(modified_at)::DATE + 1 FROM landing_files) AS next_name
    FROM feed_configs
    WHERE lower(read_max) IS DISTINCT FROM 'true' AND lower(src_format) IS DISTINCT FROM 'delta'),
names AS (
    SELECT feed_id, next_name, item_name, false AS in_log FROM feeds JOIN landing_files USING (src_path)
    UNION ALL SELECT feed_id, next_name, file_name, true FROM feeds JOIN load_log ON table_name = upper(src_table))
SELECT feed_id, item_name, bool_or(NOT in_log) AS landed, bool_or(in_log) AS logged
FROM names WHERE item_name >= next_name
GROUP BY feed_id, item_name

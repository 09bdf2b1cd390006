SELECT 'folder' AS kind, src_path AS name, count(*) AS entries, max(modified_at) AS last_active_at
FROM landing_files ANTI JOIN feed_configs USING (src_path) GROUP BY src_path
UNION ALL
SELECT 'table', object_name, 1, NULL
FROM catalog_objects ANTI JOIN feed_configs ON object_name = lower(tgt_catalog || '.' || tgt_schema || '.' || tgt_table)
WHERE object_kind != 'schema'
UNION ALL
SELECT 'log', table_name, count(*), max(loaded_at)
FROM load_log ANTI JOIN feed_configs ON table_name = upper(src_table) GROUP BY table_name

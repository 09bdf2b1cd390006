WITH feeds AS (
    SELECT *, lower(tgt_table_type) = 'external' AS is_external,
        coalesce(lower(read_max) = 'true', false) AS newest_only,
        rtrim(src_path, '/') || '/' AS source_folder, rtrim(tgt_location, '/') || '/' AS target_folder,
        coalesce(src_table != '' AND src_format != '' AND src_path != '' AND tgt_catalog != '' AND tgt_schema != ''
            AND tgt_table != '' AND tgt_table_type != '' AND (NOT is_external OR tgt_location != ''), false) AS complete
    FROM feed_configs),
checked AS (SELECT * FROM feeds WHERE complete)
SELECT feed_id, 'missing_setting' AS problem FROM feeds WHERE NOT complete
UNION ALL SELECT feed_id, 'location_overlap' FROM checked
WHERE is_external AND (starts_with(source_folder, target_folder) OR starts_with(target_folder, source_folder))
UNION ALL SELECT feed_id, 'flag_conflict' FROM checked
WHERE newest_only AND lower(read_after_checkpoint) = 'true' OR NOT newest_only AND lower(src_format) = 'delta'
UNION ALL SELECT feed_id, 'empty_source' FROM checked ANTI JOIN landing_files USING (src_path)
UNION ALL SELECT feed_id, 'schema_not_found' FROM checked
ANTI JOIN catalog_objects ON object_kind = 'schema' AND object_name = lower(tgt_catalog || '.' || tgt_schema)
UNION ALL SELECT feed_id, 'bad_mode' FROM checked
WHERE coalesce(lower(load_mode), '') NOT IN ('append', 'overwrite', 'ignore', 'error', 'errorifexists')
UNION ALL SELECT DISTINCT feed_id, 'unknown_transform' FROM (SELECT feed_id, unnest(transforms) AS step FROM checked)
WHERE coalesce(step.transform_name, '') NOT IN ('standardize_date', 'remove_spaces')

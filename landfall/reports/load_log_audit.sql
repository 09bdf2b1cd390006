WITH entries AS (
    SELECT *, coalesce(upper(trim(table_name, ' ')), '') AS table_key,
        coalesce(file_name IS NOT NULL AND table_name = table_key, false) AS visible
    FROM load_log),
compared AS (
    SELECT *, visible AND EXISTS (
        SELECT 1 FROM entries AS other WHERE other.visible AND other.table_key = entries.table_key
            AND other.loaded_at < entries.loaded_at AND other.file_name > entries.file_name) AS out_of_order
    FROM entries)
SELECT table_key, count(*) AS entries, count(*) FILTER (NOT visible) AS hidden_entries,
    count(DISTINCT file_name) FILTER (visible) AS item_count,
    count(*) FILTER (visible) - count(DISTINCT file_name) FILTER (visible) AS repeated_entries,
    count(*) FILTER (out_of_order) AS out_of_order_entries,
    (SELECT count(*) FROM feed_configs WHERE upper(src_table) = table_key) AS feed_count
FROM compared GROUP BY table_key

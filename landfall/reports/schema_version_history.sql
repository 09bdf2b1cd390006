WITH items AS (
    SELECT src_path, item_name,
        [[entry.col_name, entry.col_type] FOR entry IN arg_min(file_columns, file_path)] AS layout
    FROM landing_files WHERE file_columns IS NOT NULL GROUP BY 1, 2),
compared AS (SELECT *, lag(layout) OVER (PARTITION BY src_path ORDER BY item_name) AS earlier FROM items),
numbered AS (
    SELECT *, count(*) FILTER (layout IS DISTINCT FROM earlier) OVER (PARTITION BY src_path ORDER BY item_name)
        AS version_no
    FROM compared)
SELECT src_path, version_no, min(item_name) AS first_item, max(item_name) AS last_item, count(*) AS item_count,
    max(len(layout))::INTEGER AS column_count,
    arg_min(CASE WHEN earlier IS NULL THEN 'first' WHEN len(layout) > len(earlier) THEN 'added'
        WHEN len(layout) < len(earlier) THEN 'dropped' ELSE 'mismatch' END, item_name) AS change_type
FROM numbered GROUP BY 1, 2

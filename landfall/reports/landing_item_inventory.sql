WITH items AS (
    SELECT src_path, item_name, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
        count(*) FILTER (size_bytes = 0) AS empty_files, max(modified_at) AS arrived_at,
        row_number() OVER (PARTITION BY src_path ORDER BY item_name) AS name_rank,
        replace(regexp_extract(item_name, '_\d{4}-\d\d-\d\dT(\d\d:\d\d:\d\d|\d{6})'), ':', '') AS spelled,
        try_strptime(spelled, '_%Y-%m-%dT%H%M%S') AS parsed
    FROM landing_files GROUP BY 1, 2)
SELECT * EXCLUDE (spelled, parsed),
    CASE WHEN year(parsed) >= 1 AND strftime(parsed, '_%Y-%m-%dT%H%M%S') = spelled THEN parsed END AS named_at
FROM items

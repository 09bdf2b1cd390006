WITH logged AS (SELECT file_name AS name FROM load_log WHERE table_name = 'POSTINGS'),
counts AS (
    SELECT name AS item_name, EXISTS (SELECT 1 FROM logged WHERE logged.name = items.name) AS logged,
        (SELECT count(*) FROM landed_postings WHERE landed_postings.item_name = name) AS pre_load_cnt,
        (SELECT count(*) FROM stored_postings WHERE stored_postings.item_name = name) AS post_load_cnt
    FROM (SELECT name FROM logged UNION SELECT item_name FROM stored_postings) AS items WHERE name IS NOT NULL)
SELECT *, pre_load_cnt - post_load_cnt AS cnt_diff,
    CASE WHEN pre_load_cnt = 0 THEN 'no_source' WHEN cnt_diff = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM counts

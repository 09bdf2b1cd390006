WITH compared AS (
    SELECT item_name, doc_no, doc_line, record_mode, changed_at, partner_id, material_code, cost_center,
        posting_date, due_date, amount, currency, memo,
        count(*) FILTER (landed) AS landed_copies, count(*) FILTER (NOT landed) AS stored_copies
    FROM (SELECT *, true AS landed FROM landed_postings UNION ALL SELECT *, false FROM stored_postings)
    GROUP BY ALL)
SELECT * FROM compared
WHERE landed_copies != stored_copies AND item_name IN (SELECT item_name FROM landed_postings)
    AND item_name IN (SELECT file_name FROM load_log WHERE table_name = 'POSTINGS')

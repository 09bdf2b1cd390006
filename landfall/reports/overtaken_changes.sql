WITH keys AS (
    SELECT item_name, doc_no, doc_line, max(changed_at) AS newest FROM landed_postings
    WHERE doc_no IS NOT NULL AND doc_line IS NOT NULL GROUP BY ALL)
SELECT item_name, count(*) AS changed_keys,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM keys AS earlier
        WHERE earlier.doc_no = keys.doc_no AND earlier.doc_line = keys.doc_line
            AND earlier.item_name < keys.item_name AND earlier.newest > keys.newest)) AS overtaken_keys
FROM keys
GROUP BY item_name

WITH contents AS (
    SELECT item_name, struct_pack(doc_no, doc_line, record_mode, changed_at, partner_id, material_code, cost_center,
        posting_date, due_date, amount, currency, memo) AS content
    FROM landed_postings),
items AS (
    SELECT item_name, count(*) AS row_count, count(*) FILTER (first_item < item_name) AS rows_seen_before,
        list(content ORDER BY content) AS all_rows
    FROM (SELECT *, min(item_name) OVER (PARTITION BY content) AS first_item FROM contents) GROUP BY 1)
SELECT item_name, row_count, rows_seen_before, nullif(min(item_name) OVER (PARTITION BY all_rows), item_name) AS copy_of
FROM items

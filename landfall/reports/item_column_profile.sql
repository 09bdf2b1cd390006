WITH cells AS (
    SELECT item_name,
        unnest(['record_mode', 'material_code', 'cost_center', 'posting_date', 'due_date', 'currency', 'memo'])
            AS column_name,
        unnest([record_mode, material_code, cost_center, posting_date, due_date, currency, memo]) AS text
    FROM landed_postings),
counted AS (SELECT *, count(text) OVER (PARTITION BY item_name, column_name, text) AS frequency FROM cells)
SELECT item_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count,
    max(length(text))::INTEGER AS max_length, first(text ORDER BY frequency DESC, text) AS top_value,
    max(frequency) AS top_count
FROM counted GROUP BY 1, 2

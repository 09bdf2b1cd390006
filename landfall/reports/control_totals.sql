SELECT item_name, currency,
    coalesce(sum(amount) FILTER (landed), 0)::DECIMAL(25, 2) AS landed_total,
    coalesce(sum(amount) FILTER (NOT landed), 0)::DECIMAL(25, 2) AS stored_total,
    landed_total = stored_total AS balanced
FROM (SELECT *, true AS landed FROM landed_postings UNION ALL SELECT *, false FROM stored_postings)
WHERE item_name IN (SELECT file_name FROM load_log WHERE table_name = 'POSTINGS')
GROUP BY item_name, currency

WITH cells AS (
    SELECT item_name, 'posting_date' AS column_name, posting_date AS text FROM landed_postings
    UNION ALL SELECT item_name, 'due_date', due_date FROM landed_postings)
SELECT item_name, column_name,
    CASE WHEN text IS NULL THEN 'missing' WHEN trim(text, ' ') = '' THEN 'blank'
        WHEN strftime(try_strptime(text, '%d/%m/%Y'), '%d/%m/%Y') = text
            AND year(try_strptime(text, '%d/%m/%Y')) BETWEEN 1 AND 9999 THEN 'dd/MM/yyyy'
        WHEN strftime(try_strptime(text, '%m/%d/%Y'), '%m/%d/%Y') = text
            AND year(try_strptime(text, '%m/%d/%Y')) BETWEEN 1 AND 9999 THEN 'MM/dd/yyyy'
        WHEN strftime(try_strptime(text, '%Y%m%d'), '%Y%m%d') = text
            AND year(try_strptime(text, '%Y%m%d')) BETWEEN 1 AND 9999 THEN 'yyyyMMdd'
        WHEN strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d') = text
            AND year(try_strptime(text, '%Y-%m-%d')) BETWEEN 1 AND 9999 THEN 'yyyy-MM-dd'
        WHEN strftime(try_strptime(text, '%d.%m.%Y'), '%d.%m.%Y') = text
            AND year(try_strptime(text, '%d.%m.%Y')) BETWEEN 1 AND 9999 THEN 'dd.MM.yyyy'
        ELSE 'other' END AS date_form,
    count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY item_name, column_name) AS value_share
FROM cells GROUP BY 1, 2, 3

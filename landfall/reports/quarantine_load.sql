WITH judged AS (
    SELECT *,
        CASE WHEN strftime(try_strptime(posting_date, '%d/%m/%Y'), '%d/%m/%Y') = posting_date
            AND year(try_strptime(posting_date, '%d/%m/%Y')) BETWEEN 1 AND 9999
            THEN strftime(try_strptime(posting_date, '%d/%m/%Y'), '%Y-%m-%d') END AS posting_day,
        CASE WHEN strftime(try_strptime(due_date, '%d/%m/%Y'), '%d/%m/%Y') = due_date
            AND year(try_strptime(due_date, '%d/%m/%Y')) BETWEEN 1 AND 9999
            THEN strftime(try_strptime(due_date, '%d/%m/%Y'), '%Y-%m-%d') END AS due_day,
        if(doc_no IS NULL OR doc_line IS NULL, ['no_key'], [])
            || if(posting_date IS NOT NULL AND posting_day IS NULL, ['bad_posting_date'], [])
            || if(due_date IS NOT NULL AND due_day IS NULL, ['bad_due_date'], []) AS found
    FROM landed_postings)
SELECT * EXCLUDE (posting_day, due_day, found) REPLACE (
        if(found = [], posting_day, posting_date) AS posting_date, if(found = [], due_day, due_date) AS due_date),
    if(found = [], 'target', 'quarantine') AS destination, found AS reasons
FROM judged

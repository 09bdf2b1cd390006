SELECT * REPLACE (
    CASE WHEN strftime(try_strptime(posting_date, '%d/%m/%Y'), '%d/%m/%Y') = posting_date
        AND year(try_strptime(posting_date, '%d/%m/%Y')) BETWEEN 1 AND 9999
        THEN strftime(try_strptime(posting_date, '%d/%m/%Y'), '%Y-%m-%d') END AS posting_date,
    CASE WHEN strftime(try_strptime(due_date, '%d/%m/%Y'), '%d/%m/%Y') = due_date
        AND year(try_strptime(due_date, '%d/%m/%Y')) BETWEEN 1 AND 9999
        THEN strftime(try_strptime(due_date, '%d/%m/%Y'), '%Y-%m-%d') END AS due_date)
FROM stored_postings

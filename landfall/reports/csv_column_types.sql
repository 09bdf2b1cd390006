WITH lines AS (
    SELECT item_name, string_split(line_text, '|') AS fields, string_split(first(line_text) OVER file, '|') AS names,
        line_no > first(line_no) OVER file AND len(fields) = len(names) AS counts
    FROM landed_partner_lines WINDOW file AS (PARTITION BY item_name, file_name ORDER BY line_no)),
cells AS (
    SELECT item_name, unnest(names) AS column_name, nullif(unnest(if(counts, fields, [])), '') AS text FROM lines)
SELECT item_name, column_name, count(text) AS filled_values, coalesce(max(length(text)), 0)::INTEGER AS max_length,
    CASE WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN count(text) = count(*) FILTER (strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d') = text
            AND year(try_strptime(text, '%Y-%m-%d')) BETWEEN 1 AND 9999) THEN 'date'
        ELSE 'string' END AS inferred_type
FROM cells WHERE column_name != '' GROUP BY 1, 2

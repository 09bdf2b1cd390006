WITH ranked AS (
    SELECT *, replace(material_code, ' ', '') AS code, dense_rank() OVER (ORDER BY item_name DESC) AS age,
        age = 1 AS is_new
    FROM landed_materials),
compared AS (
    SELECT code,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'deleted' END AS change_type,
        if(count(DISTINCT [material_text]) * 2 > count(DISTINCT (is_new, material_text)), ['material_text'], [])
            || if(count(DISTINCT [created_on]) * 2 > count(DISTINCT (is_new, created_on)), ['created_on'], [])
            || if(count(DISTINCT [price]) * 2 > count(DISTINCT (is_new, price)), ['price'], [])
            || if(count(DISTINCT [weight_kg]) * 2 > count(DISTINCT (is_new, weight_kg)), ['weight_kg'], [])
            || if(count(DISTINCT [is_active]) * 2 > count(DISTINCT (is_new, is_active)), ['is_active'], [])
            || if(count(DISTINCT [priced_on]) * 2 > count(DISTINCT (is_new, priced_on)), ['priced_on'], [])
            || if(count(DISTINCT [dims]) * 2 > count(DISTINCT (is_new, dims)), ['dims'], [])
            || if(count(DISTINCT [plants]) * 2 > count(DISTINCT (is_new, plants)), ['plants'], []) AS changed
    FROM ranked WHERE age <= 2 AND code != '' GROUP BY code)
SELECT code AS material_code, change_type, if(change_type = 'updated', changed, []) AS changed_columns
FROM compared WHERE changed != []

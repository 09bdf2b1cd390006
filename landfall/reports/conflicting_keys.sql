SELECT item_name, code AS material_code, count(*) AS row_count,
    count(DISTINCT (material_text, created_on, price, weight_kg, is_active, priced_on, dims, plants)) AS variants
FROM (SELECT *, replace(material_code, ' ', '') AS code FROM landed_materials)
WHERE code != ''
GROUP BY item_name, code
HAVING variants > 1

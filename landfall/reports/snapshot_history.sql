WITH extracts AS (
    SELECT item_name, row_number() OVER (ORDER BY item_name) AS place FROM landed_materials GROUP BY 1),
states AS (
    SELECT replace(material_code, ' ', '') AS code, place, price, material_text, is_active
    FROM landed_materials JOIN extracts USING (item_name) WHERE code != ''
    QUALIFY row_number() OVER (PARTITION BY code, place
        ORDER BY price DESC NULLS LAST, material_text DESC NULLS LAST, is_active DESC NULLS LAST) = 1),
versions AS (
    SELECT code, price, material_text, is_active, min(place) AS first_place, max(place) AS last_place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY code, price, material_text, is_active ORDER BY place) AS run
        FROM states)
    GROUP BY code, price, material_text, is_active, run)
SELECT code AS material_code, (row_number() OVER (PARTITION BY code ORDER BY first_place))::INTEGER AS version_no,
    price, material_text, is_active, opening.item_name AS valid_from, closing.item_name AS valid_to
FROM versions
JOIN extracts AS opening ON opening.place = first_place
LEFT JOIN extracts AS closing ON closing.place = last_place + 1

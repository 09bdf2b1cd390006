WITH used AS (SELECT item_name, replace(material_code, ' ', '') AS code FROM landed_postings),
listed AS (SELECT item_name, replace(material_code, ' ', '') AS code FROM landed_materials),
master AS (SELECT code FROM listed WHERE item_name = (SELECT max(item_name) FROM listed))
SELECT code AS material_code, count(*) AS posting_rows, min(item_name) AS first_item,
    (SELECT max(item_name) FROM listed WHERE listed.code = used.code) AS last_listed_in
FROM used ANTI JOIN master USING (code) WHERE code != '' GROUP BY code

SELECT * REPLACE (replace(material_code, ' ', '') AS material_code, replace(material_text, ' ', '') AS material_text)
FROM landed_materials

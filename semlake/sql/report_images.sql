WITH parts AS (
    SELECT item_id, workspace_id, display_name, fetched_at,
           list_filter(definition.parts, lambda p: p.path = 'report.json')[1].payload AS payload
    FROM item_definitions
    WHERE item_type = 'Report'
), cur AS (
    SELECT * FROM parts
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, payload ASC NULLS LAST) = 1
), decoded AS (
    SELECT item_id AS report_id, display_name AS report_name, workspace_id,
           CASE WHEN regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AND length(payload) % 4 = 0
                     AND to_base64(from_base64(payload)) = payload
                THEN try(decode(from_base64(payload))) END AS txt
    FROM cur
), reports AS (
    SELECT * FROM decoded WHERE txt IS NOT NULL AND json_valid(txt)
), pk AS (
    SELECT report_id, unnest(json_extract(txt, '$.resourcePackages[*]')) AS p FROM reports
), items AS (
    SELECT report_id, unnest(json_extract(p, '$.resourcePackage.items[*]')) AS i
    FROM pk WHERE CAST(json_extract(p, '$.resourcePackage.type') AS DOUBLE) = 1
)
SELECT report_id, json_extract_string(i, '$.name') AS image_name, json_extract_string(i, '$.path') AS image_path
FROM items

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
), s AS (SELECT report_id, unnest(json_extract(txt, '$.sections[*]')) AS s FROM reports),
c AS (
    SELECT report_id, json_extract_string(s, '$.name') AS page_id, json_extract_string(s, '$.displayName') AS page_name,
           CASE WHEN json_valid(json_extract_string(s, '$.config')) THEN json_extract_string(s, '$.config') END AS cfg
    FROM s
), r AS (SELECT report_id, page_id, page_name, unnest(json_extract(cfg, '$.relationships[*]')) AS r FROM c)
SELECT report_id, page_id, page_name, json_extract_string(r, '$.source') AS source_visual_id,
       json_extract_string(r, '$.target') AS target_visual_id,
       TRY_CAST(json_extract_string(r, '$.type') AS INTEGER) AS type_id,
       CASE TRY_CAST(json_extract_string(r, '$.type') AS INTEGER)
           WHEN 0 THEN 'blank' WHEN 1 THEN 'Filter' WHEN 2 THEN 'Highlight' WHEN 3 THEN 'None' END AS type
FROM r

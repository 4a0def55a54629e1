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
), types AS (
    SELECT report_id,
           flatten(list_transform(json_extract(txt, '$.sections[*]'),
               lambda s: list_transform(coalesce(json_extract(s, '$.visualContainers[*]'), []),
                   lambda v: json_extract_string(json_extract_string(v, '$.config'), '$.singleVisual.visualType'))))
               AS types
    FROM reports
), cv AS (
    SELECT report_id, unnest(json_extract_string(txt, '$.publicCustomVisuals[*]')) AS custom_visual_name FROM reports
)
SELECT cv.report_id, cv.custom_visual_name, coalesce(list_contains(types.types, cv.custom_visual_name), false)
       AS used_in_report
FROM cv JOIN types USING (report_id)

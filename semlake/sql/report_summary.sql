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
), pkc AS (
    SELECT report_id,
           sum(CASE WHEN CAST(json_extract(p, '$.resourcePackage.type') AS DOUBLE) = 2
                    THEN coalesce(json_array_length(json_extract(p, '$.resourcePackage.items')), 0) ELSE 0 END) AS themes,
           sum(CASE WHEN CAST(json_extract(p, '$.resourcePackage.type') AS DOUBLE) = 1
                    THEN coalesce(json_array_length(json_extract(p, '$.resourcePackage.items')), 0) ELSE 0 END) AS images
    FROM pk GROUP BY report_id
)
SELECT r.report_id, r.report_name,
       CAST(coalesce(json_array_length(json_extract(txt, '$.sections')), 0) AS INTEGER) AS page_count,
       CAST(coalesce(json_array_length(json_extract(txt, '$.publicCustomVisuals')), 0) AS INTEGER) AS custom_visual_count,
       CAST(coalesce(pkc.themes, 0) AS INTEGER) AS theme_count,
       CAST(coalesce(pkc.images, 0) AS INTEGER) AS image_count,
       CAST(coalesce(CASE WHEN json_valid(json_extract_string(txt, '$.filters'))
                          THEN json_array_length(json_extract_string(txt, '$.filters')) END, 0) AS INTEGER)
           AS report_filter_count
FROM reports r LEFT JOIN pkc USING (report_id)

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
), s AS (
    SELECT report_id, json_extract_string(txt, '$.publicCustomVisuals[*]') AS customs,
           unnest(json_extract(txt, '$.sections[*]')) AS s
    FROM reports
), v AS (
    SELECT report_id, customs, json_extract_string(s, '$.name') AS page_id,
           json_extract_string(s, '$.displayName') AS page_name, unnest(json_extract(s, '$.visualContainers[*]')) AS vc
    FROM s
), c AS (
    SELECT *, CASE WHEN json_valid(json_extract_string(vc, '$.config')) THEN json_extract_string(vc, '$.config') END
              AS cfg
    FROM v
), f AS (
    SELECT *, json_extract_string(cfg, '$.singleVisual.visualType') AS vt,
           json_extract_string(cfg, '$.singleVisual.vcObjects.title[0].properties.text.expr.Literal.Value') AS t,
           json_extract_string(cfg, '$.singleVisual.vcObjects.general[0].properties.altText.expr.Literal.Value') AS alt,
           json_extract_string(cfg, '$.singleVisual.objects.data[0].properties.mode.expr.Literal.Value') AS mode,
           CAST(coalesce(json_array_length(cfg, '$.singleVisual.prototypeQuery.Select'), 0) AS INTEGER) AS n
    FROM c
), visuals AS (
    SELECT report_id, page_id, json_extract_string(cfg, '$.name') AS visual_id, page_name,
           CASE WHEN t IS NULL THEN NULL WHEN length(t) >= 2 THEN substr(t, 2, length(t) - 2) ELSE '' END AS title,
           coalesce(vt, 'Group') AS type,
           coalesce(TRY_CAST(json_extract(cfg, '$.singleVisualGroup.isHidden') AS BOOLEAN),
                    coalesce(json_extract_string(cfg, '$.singleVisual.display.mode') = 'hidden', false)) AS hidden,
           vt IS NULL AS is_group,
           TRY_CAST(json_extract(vc, '$.x') AS DOUBLE) AS x, TRY_CAST(json_extract(vc, '$.y') AS DOUBLE) AS y,
           CAST(trunc(TRY_CAST(json_extract(vc, '$.z') AS DOUBLE)) AS INTEGER) AS z,
           TRY_CAST(json_extract(vc, '$.width') AS DOUBLE) AS width,
           TRY_CAST(json_extract(vc, '$.height') AS DOUBLE) AS height,
           CAST(trunc(TRY_CAST(json_extract(cfg, '$.layouts[0].position.tabOrder') AS DOUBLE)) AS INTEGER) AS tab_order,
           coalesce(list_contains(customs, coalesce(vt, 'Group')), false) AS custom_visual,
           n AS object_count, n > 0 AS data_visual,
           coalesce(json_extract_string(cfg, '$.singleVisual.showAllRoles[0]') = 'Values', false)
               AS show_items_with_no_data,
           CASE WHEN alt IS NULL THEN NULL WHEN length(alt) >= 2 THEN substr(alt, 2, length(alt) - 2) ELSE '' END
               AS alt_text,
           CASE WHEN coalesce(vt, 'Group') = 'slicer' AND mode = '''Basic''' THEN 'List'
                WHEN coalesce(vt, 'Group') = 'slicer' AND mode = '''Dropdown''' THEN 'Dropdown' ELSE 'N/A' END
               AS slicer_type
    FROM f
)
SELECT * FROM visuals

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
p AS (
    SELECT report_id, s,
           CASE WHEN json_valid(json_extract_string(s, '$.config')) THEN json_extract_string(s, '$.config') END AS cfg,
           TRY_CAST(json_extract(s, '$.width') AS DOUBLE) AS w, TRY_CAST(json_extract(s, '$.height') AS DOUBLE) AS h,
           TRY_CAST(json_extract(s, '$.displayOption') AS DOUBLE) AS opt
    FROM s
), f AS (
    SELECT *,
           json_extract_string(cfg, '$.objects.background[0].properties.color.solid.color.expr.Literal.Value') AS bl,
           json_extract_string(cfg, '$.objects.background[0].properties.color.solid.color.expr.ThemeDataColor.ColorId') AS bc,
           json_extract_string(cfg, '$.objects.background[0].properties.image.image.url.expr.ResourcePackageItem.ItemName') AS bi,
           json_extract_string(cfg, '$.objects.outspace[0].properties.color.solid.color.expr.Literal.Value') AS wl,
           json_extract_string(cfg, '$.objects.outspace[0].properties.color.solid.color.expr.ThemeDataColor.ColorId') AS wc,
           json_extract_string(cfg, '$.objects.outspace[0].properties.image.image.url.expr.ResourcePackageItem.ItemName') AS wi,
           json_extract_string(cfg, '$.objects.displayArea[0].properties.verticalAlignment.expr.Literal.Value') AS va,
           json_extract_string(s, '$.filters') AS flt
    FROM p
)
SELECT report_id, json_extract_string(s, '$.name') AS page_id, json_extract_string(s, '$.displayName') AS page_name,
       coalesce(TRY_CAST(json_extract(cfg, '$.visibility') AS DOUBLE) = 1, false) AS hidden,
       CAST(trunc(w) AS INTEGER) AS page_width, CAST(trunc(h) AS INTEGER) AS page_height,
       CAST(trunc(opt) AS INTEGER) AS display_option,
       CASE WHEN opt = 3 AND w = 320 AND h = 240 THEN 'Tooltip' WHEN w = 816 AND h = 1056 THEN 'Letter'
            WHEN w = 960 AND h = 720 THEN '4:3' WHEN w = 1280 AND h = 720 THEN '16:9' ELSE 'Custom' END AS type,
       coalesce(bl, bc, bi) AS background,
       CASE WHEN bl IS NOT NULL THEN 'Custom Color' WHEN bc IS NOT NULL THEN 'Standard Color'
            WHEN bi IS NOT NULL THEN 'Image' END AS background_type,
       coalesce(wl, wc, wi) AS wallpaper,
       CASE WHEN wl IS NOT NULL THEN 'Custom Color' WHEN wc IS NOT NULL THEN 'Standard Color'
            WHEN wi IS NOT NULL THEN 'Image' END AS wallpaper_type,
       CASE WHEN va IS NULL THEN 'Top' WHEN length(va) >= 2 THEN substr(va, 2, length(va) - 2) ELSE '' END
           AS vertical_alignment,
       CAST(coalesce(json_array_length(s, '$.visualContainers'), 0) AS INTEGER) AS visual_count,
       CAST(coalesce(CASE WHEN json_valid(flt) THEN json_array_length(flt) END, 0) AS INTEGER) AS page_filter_count
FROM f

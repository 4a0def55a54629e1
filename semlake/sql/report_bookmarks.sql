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
), bm AS (
    SELECT report_id, txt, unnest(json_extract(cfg, '$.bookmarks[*]')) AS b
    FROM (SELECT report_id, txt,
                 CASE WHEN json_valid(json_extract_string(txt, '$.config')) THEN json_extract_string(txt, '$.config') END
                     AS cfg
          FROM reports)
), sec AS (
    SELECT report_id, txt, b, json_extract(b, '$.explorationState.sections') AS sections,
           json_extract_string(b, '$.explorationState.activeSection') AS active
    FROM bm
), pairs AS (
    SELECT report_id, txt, b, active,
           flatten(list_transform(coalesce(json_keys(sections), []), lambda k:
               list_transform(coalesce(json_keys(json_extract(sections, '$."' || k || '".visualContainers')), []),
                   lambda v: {'vid': v, 'hidden': coalesce(json_extract_string(sections,
                       '$."' || k || '".visualContainers."' || v || '".singleVisual.display.mode') = 'hidden',
                       false)}))) AS vis
    FROM sec
), pages AS (
    SELECT report_id, json_extract_string(s, '$.name') AS page_id, json_extract_string(s, '$.displayName') AS page_name
    FROM (SELECT report_id, unnest(json_extract(txt, '$.sections[*]')) AS s FROM reports)
), first_pages AS (
    SELECT report_id, page_id, first(page_name) AS page_name FROM pages GROUP BY ALL
), rows_ AS (
    SELECT report_id, b, active, unnest(CASE WHEN len(vis) = 0 THEN [NULL] ELSE vis END) AS u FROM pairs
)
SELECT r.report_id, json_extract_string(b, '$.name') AS bookmark_id, json_extract_string(b, '$.displayName') AS bookmark_name,
       active AS page_id, p.page_name, u.vid AS visual_id, coalesce(u.hidden, false) AS visual_hidden
FROM rows_ r LEFT JOIN first_pages p ON p.report_id = r.report_id AND p.page_id = r.active

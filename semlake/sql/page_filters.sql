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
f AS (
    SELECT report_id, json_extract_string(s, '$.name') AS page_id, json_extract_string(s, '$.displayName') AS page_name,
           unnest(json_extract(json_extract_string(s, '$.filters'), '$[*]')) AS f
    FROM s WHERE json_valid(json_extract_string(s, '$.filters'))
)
SELECT report_id, page_id, page_name, json_extract_string(f, '$.name') AS filter_name,
       json_extract_string(f, '$.type') AS type,
       CASE WHEN json_extract_string(f, '$.expression.HierarchyLevel.Level') IS NOT NULL
                 AND json_extract_string(f, '$.expression.HierarchyLevel.Expression.Hierarchy.Hierarchy') IS NOT NULL
            THEN json_extract_string(f, '$.expression.HierarchyLevel.Expression.Hierarchy.Hierarchy') || '.'
                 || json_extract_string(f, '$.expression.HierarchyLevel.Level')
            WHEN json_extract_string(f, '$.expression.Measure.Property') IS NOT NULL
            THEN json_extract_string(f, '$.expression.Measure.Property')
            WHEN json_extract_string(f, '$.expression.Column.Property') IS NOT NULL
            THEN json_extract_string(f, '$.expression.Column.Property') END AS object_name,
       CASE WHEN json_extract_string(f, '$.expression.HierarchyLevel.Level') IS NOT NULL
                 AND json_extract_string(f, '$.expression.HierarchyLevel.Expression.Hierarchy.Hierarchy') IS NOT NULL
            THEN 'Hierarchy'
            WHEN json_extract_string(f, '$.expression.Measure.Property') IS NOT NULL THEN 'Measure'
            WHEN json_extract_string(f, '$.expression.Column.Property') IS NOT NULL THEN 'Column' END AS object_type,
       CASE WHEN json_extract_string(f, '$.expression.HierarchyLevel.Level') IS NOT NULL
                 AND json_extract_string(f, '$.expression.HierarchyLevel.Expression.Hierarchy.Hierarchy') IS NOT NULL
            THEN json_extract_string(f, '$.expression.HierarchyLevel.Expression.Hierarchy.Expression.SourceRef.Entity')
            WHEN json_extract_string(f, '$.expression.Measure.Property') IS NOT NULL
            THEN json_extract_string(f, '$.expression.Measure.Expression.SourceRef.Entity')
            WHEN json_extract_string(f, '$.expression.Column.Property') IS NOT NULL
            THEN json_extract_string(f, '$.expression.Column.Expression.SourceRef.Entity') END AS table_name,
       coalesce(TRY_CAST(json_extract(f, '$.isHiddenInViewMode') AS BOOLEAN), false) AS hidden,
       coalesce(TRY_CAST(json_extract(f, '$.isLockedInViewMode') AS BOOLEAN), false) AS locked
FROM f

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
v AS (SELECT report_id, json_extract_string(s, '$.name') AS page_id, unnest(json_extract(s, '$.visualContainers[*]')) AS vc
      FROM s),
c AS (SELECT report_id, page_id,
             CASE WHEN json_valid(json_extract_string(vc, '$.config')) THEN json_extract_string(vc, '$.config') END AS cfg
      FROM v),
vis AS (SELECT report_id, page_id, json_extract_string(cfg, '$.name') AS visual_id, json_extract(cfg, '$.singleVisual') AS sv
        FROM c WHERE json_type(cfg, '$.singleVisual.projections') = 'OBJECT'),
sel AS (SELECT report_id, page_id, visual_id, sv, unnest(json_extract(sv, '$.prototypeQuery.Select[*]')) AS s FROM vis),
grp AS (SELECT report_id, page_id, visual_id, sv, unnest(json_extract(s, '$.SparklineData.Groupings[*]')) AS g FROM sel),
fields AS (
    SELECT report_id, page_id, visual_id, sv, json_extract_string(s, '$.Column.Property') AS name,
           json_extract_string(s, '$.Column.Expression.SourceRef.Source') AS src, 'Column' AS object_type, false AS sparkline
    FROM sel
    UNION ALL
    SELECT report_id, page_id, visual_id, sv, json_extract_string(s, '$.Measure.Property') AS name,
           json_extract_string(s, '$.Measure.Expression.SourceRef.Source') AS src, 'Measure' AS object_type, false AS sparkline
    FROM sel
    UNION ALL
    SELECT report_id, page_id, visual_id, sv, json_extract_string(s, '$.HierarchyLevel.Level') AS name,
           json_extract_string(s, '$.HierarchyLevel.Expression.Hierarchy.Expression.SourceRef.Source') AS src, 'Hierarchy' AS object_type, false AS sparkline
    FROM sel
    UNION ALL
    SELECT report_id, page_id, visual_id, sv, json_extract_string(s, '$.Aggregation.Expression.Column.Property') AS name,
           json_extract_string(s, '$.Aggregation.Expression.Column.Expression.SourceRef.Source') AS src, 'Column' AS object_type, false AS sparkline
    FROM sel
    UNION ALL
    SELECT report_id, page_id, visual_id, sv, json_extract_string(s, '$.SparklineData.Measure.Measure.Property') AS name,
           json_extract_string(s, '$.SparklineData.Measure.Measure.Expression.SourceRef.Source') AS src, 'Measure' AS object_type, true AS sparkline
    FROM sel
    UNION ALL
    SELECT report_id, page_id, visual_id, sv, json_extract_string(s, '$.SparklineData.Measure.Aggregation.Expression.Column.Property') AS name,
           json_extract_string(s, '$.SparklineData.Measure.Aggregation.Expression.Column.Expression.SourceRef.Source') AS src, 'Column' AS object_type, true AS sparkline
    FROM sel
    UNION ALL
    SELECT report_id, page_id, visual_id, sv, json_extract_string(g, '$.Column.Property') AS name,
           json_extract_string(g, '$.Column.Expression.SourceRef.Source') AS src, 'Column' AS object_type, true AS sparkline
    FROM grp
), resolved AS (
    SELECT report_id, page_id, visual_id, sv, name, object_type, sparkline,
           list_filter(coalesce(json_extract(sv, '$.prototypeQuery.From[*]'), []::JSON[]),
                       lambda f: json_extract_string(f, '$.Name') = src)[1] ->> '$.Entity' AS table_name
    FROM fields WHERE name IS NOT NULL
), slots AS (
    SELECT *, flatten(list_transform(coalesce(json_keys(json_extract(sv, '$.projections')), []::VARCHAR[]), lambda k:
               list_transform(coalesce(json_extract(json_extract(sv, '$.projections."' || k || '"'), '$[*]'), []::JSON[]), lambda p:
                   {'slot': k, 'ref': json_extract_string(p, '$.queryRef'),
                    'active': coalesce(TRY_CAST(json_extract(p, '$.active') AS BOOLEAN), false)}))) AS all_slots
    FROM resolved
), matched AS (
    SELECT *, list_filter(all_slots, lambda x: x.ref = table_name || '.' || name) AS m FROM slots
), rows_ AS (
    SELECT report_id, page_id, visual_id, name, object_type, table_name, sparkline,
           unnest(CASE WHEN len(m) = 0 THEN [NULL] ELSE m END) AS u
    FROM matched
)
, vobj AS (
    SELECT report_id, page_id, visual_id, name AS object_name, object_type, table_name FROM rows_
), mparts AS (
    SELECT item_id, workspace_id, display_name, fetched_at,
           list_filter(definition.parts, lambda p: p.path = 'model.bim')[1].payload AS payload
    FROM item_definitions
    WHERE item_type = 'SemanticModel'
), mcur AS (
    SELECT * FROM mparts
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, payload ASC NULLS LAST) = 1
), mdecoded AS (
    SELECT item_id AS model_id, display_name AS model_name, workspace_id,
           CASE WHEN regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AND length(payload) % 4 = 0
                     AND to_base64(from_base64(payload)) = payload
                THEN try(decode(from_base64(payload))) END AS txt
    FROM mcur
), models AS (
    SELECT * FROM mdecoded WHERE txt IS NOT NULL AND json_valid(txt)
), tables_ AS (
    SELECT model_id, unnest(json_extract(txt, '$.model.tables[*]')) AS t FROM models
), mfields AS (
    SELECT DISTINCT model_id, json_extract_string(t, '$.name') AS table_name, unnest(json_extract_string(t, '$.columns[*].name')) AS object_name,
           'Column' AS object_type FROM tables_
    UNION
    SELECT model_id, json_extract_string(t, '$.name'), unnest(json_extract_string(t, '$.measures[*].name')), 'Measure' FROM tables_
    UNION
    SELECT model_id, json_extract_string(t, '$.name'), unnest(json_extract_string(t, '$.hierarchies[*].levels[*].name')), 'Hierarchy'
    FROM tables_
), bindings AS (
    SELECT item_id AS report_id, max(model_id) AS bound_model_id FROM catalog_items WHERE item_type = 'Report' GROUP BY item_id
), used_fields AS (
    SELECT report_id, table_name, object_name, object_type, count(DISTINCT visual_id) AS visual_count
    FROM vobj GROUP BY ALL
)
SELECT f.report_id, b.bound_model_id, f.table_name, f.object_name, f.object_type, f.visual_count,
       CASE WHEN m.model_id IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM mfields x WHERE x.model_id = b.bound_model_id AND x.table_name = f.table_name
                         AND x.object_name = f.object_name AND x.object_type = f.object_type) END AS exists_in_model
FROM used_fields f LEFT JOIN bindings b USING (report_id) LEFT JOIN models m ON m.model_id = b.bound_model_id

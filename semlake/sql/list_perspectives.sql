WITH parts AS (
    SELECT item_id, workspace_id, display_name, fetched_at,
           list_filter(definition.parts, lambda p: p.path = 'model.bim')[1].payload AS payload
    FROM item_definitions
    WHERE item_type = 'SemanticModel'
), cur AS (
    SELECT * FROM parts
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, payload ASC NULLS LAST) = 1
), decoded AS (
    SELECT item_id AS model_id, display_name AS model_name, workspace_id,
           CASE WHEN regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AND length(payload) % 4 = 0
                     AND to_base64(from_base64(payload)) = payload
                THEN try(decode(from_base64(payload))) END AS txt
    FROM cur
), models AS (
    SELECT * FROM decoded WHERE txt IS NOT NULL AND json_valid(txt)
), tables_ AS (
    SELECT model_id, unnest(json_extract(txt, '$.model.tables[*]')) AS t FROM models
), p AS (SELECT model_id, unnest(json_extract(txt, '$.model.perspectives[*]')) AS p FROM models),
pt AS (SELECT model_id, json_extract_string(p, '$.name') AS perspective_name, unnest(json_extract(p, '$.tables[*]')) AS pt
       FROM p),
m AS (
    SELECT model_id, perspective_name, json_extract_string(pt, '$.name') AS table_name,
           unnest(json_extract_string(pt, '$.columns[*].name')) AS object_name, 'Column' AS object_type FROM pt
    UNION ALL
    SELECT model_id, perspective_name, json_extract_string(pt, '$.name'),
           unnest(json_extract_string(pt, '$.measures[*].name')), 'Measure' FROM pt
    UNION ALL
    SELECT model_id, perspective_name, json_extract_string(pt, '$.name'),
           unnest(json_extract_string(pt, '$.hierarchies[*].name')), 'Hierarchy' FROM pt
)
SELECT model_id, perspective_name, table_name, object_name, object_type FROM m

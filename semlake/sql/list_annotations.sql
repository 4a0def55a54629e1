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
), ma AS (SELECT model_id, unnest(json_extract(txt, '$.model.annotations[*]')) AS a FROM models),
ta AS (SELECT model_id, json_extract_string(t, '$.name') AS table_name, unnest(json_extract(t, '$.annotations[*]')) AS a
       FROM tables_)
SELECT model_id, 'Model' AS object_type, NULL::VARCHAR AS table_name, json_extract_string(a, '$.name') AS annotation_name,
       json_extract_string(a, '$.value') AS value
FROM ma
UNION ALL
SELECT model_id, 'Table', table_name, json_extract_string(a, '$.name'), json_extract_string(a, '$.value') FROM ta

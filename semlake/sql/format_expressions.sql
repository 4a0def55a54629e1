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
), m AS (
    SELECT model_id, json_extract_string(t, '$.name') AS table_name,
           unnest(json_extract(t, '$.measures[*]')) AS m
    FROM tables_
), p AS (
    SELECT model_id, json_extract_string(t, '$.name') AS table_name,
           unnest(json_extract(t, '$.partitions[*]')) AS p
    FROM tables_
)
SELECT model_id, table_name, 'Measure' AS object_type, json_extract_string(m, '$.name') AS object_name,
       replace(replace(json_extract_string(m, '$.expression'), chr(10), '<br>'), chr(9), '&emsp;') AS formatted
FROM m
UNION ALL
SELECT model_id, table_name, 'Partition', json_extract_string(p, '$.name'),
       replace(replace(json_extract_string(p, '$.query'), chr(10), '<br>'), chr(9), '&emsp;')
FROM p

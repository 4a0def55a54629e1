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
), lake AS (
    SELECT DISTINCT model_id FROM tables_
    WHERE list_contains(json_extract_string(t, '$.partitions[*].mode'), 'DirectLake')
), expr AS (
    SELECT model_id,
           list_filter(json_extract(txt, '$.model.expressions[*]'),
                       lambda e: json_extract_string(e, '$.name') = 'DatabaseQuery')[1] AS e
    FROM models
), quoted AS (
    SELECT model_id, regexp_extract_all(json_extract_string(e, '$.expression'), '"([^"]*)"', 1) AS q FROM expr
)
SELECT lake.model_id, q[1] AS sql_endpoint, q[2] AS database_id
FROM lake LEFT JOIN quoted USING (model_id)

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
), p AS (
    SELECT model_id, json_extract(txt, '$.model.relationships[*]') AS rels,
           unnest(json_extract(txt, '$.model.perspectives[*]')) AS p
    FROM models
), pt AS (
    SELECT model_id, rels, json_extract_string(p, '$.name') AS perspective_name,
           unnest(json_extract(p, '$.tables[*]')) AS pt
    FROM p
), members AS (
    SELECT model_id, perspective_name, json_extract_string(pt, '$.name') AS table_name,
           unnest(json_extract_string(pt, '$.columns[*].name')) AS column_name
    FROM pt
), with_cols AS (
    SELECT DISTINCT model_id, perspective_name, table_name FROM members
), rels AS (
    SELECT DISTINCT model_id, perspective_name, unnest(rels) AS r FROM pt
), inside AS (
    SELECT r.model_id, r.perspective_name, r.r FROM rels r
    JOIN with_cols a ON a.model_id = r.model_id AND a.perspective_name = r.perspective_name
                    AND a.table_name = json_extract_string(r.r, '$.fromTable')
    JOIN with_cols b ON b.model_id = r.model_id AND b.perspective_name = r.perspective_name
                    AND b.table_name = json_extract_string(r.r, '$.toTable')
)
SELECT DISTINCT model_id, perspective_name, table_name, column_name FROM (
    SELECT * FROM members
    UNION ALL
    SELECT model_id, perspective_name, json_extract_string(r, '$.fromTable'), json_extract_string(r, '$.fromColumn')
    FROM inside
    UNION ALL
    SELECT model_id, perspective_name, json_extract_string(r, '$.toTable'), json_extract_string(r, '$.toColumn')
    FROM inside
)

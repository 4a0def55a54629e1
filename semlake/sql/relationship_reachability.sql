WITH RECURSIVE parts AS (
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
), edges AS (
    SELECT DISTINCT model_id, json_extract_string(r, '$.fromTable') AS src, json_extract_string(r, '$.toTable') AS dst
    FROM (SELECT model_id, unnest(json_extract(txt, '$.model.relationships[*]')) AS r FROM models)
    WHERE json_extract_string(r, '$.fromTable') IS NOT NULL AND json_extract_string(r, '$.toTable') IS NOT NULL
), walk(model_id, from_table, to_table, hops, seen) AS (
    SELECT model_id, src, dst, 1, [src, dst] FROM edges
    UNION ALL
    SELECT w.model_id, w.from_table, e.dst, w.hops + 1, list_append(w.seen, e.dst)
    FROM walk w JOIN edges e ON e.model_id = w.model_id AND e.src = w.to_table
    WHERE NOT list_contains(w.seen, e.dst)
)
SELECT model_id, from_table, to_table, CAST(min(hops) AS INTEGER) AS hops
FROM walk WHERE from_table <> to_table
GROUP BY model_id, from_table, to_table

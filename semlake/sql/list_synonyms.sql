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
), cult AS (
    SELECT model_id, unnest(json_extract(txt, '$.model.cultures[*]')) AS c FROM models
), ling AS (
    SELECT model_id, json_extract_string(c, '$.linguisticMetadata.content') AS doc FROM cult
    WHERE json_valid(json_extract_string(c, '$.linguisticMetadata.content'))
), ent AS (
    SELECT model_id, json_extract_string(doc, '$.Language') AS culture_name, doc,
           unnest(json_keys(json_extract(doc, '$.Entities'))) AS ek
    FROM ling
), e AS (
    SELECT model_id, culture_name, ek, json_extract(doc, '$.Entities."' || ek || '"') AS e FROM ent
), terms AS (
    SELECT model_id, culture_name, ek,
           json_extract_string(e, '$.Definition.Binding.ConceptualEntity') AS table_name,
           json_extract_string(e, '$.Definition.Binding.ConceptualProperty') AS property,
           unnest(json_extract(e, '$.Terms[*]')) AS tm, generate_subscripts(json_extract(e, '$.Terms[*]'), 1) AS pos
    FROM e
), kv AS (
    SELECT model_id, culture_name, ek, table_name, property, pos, unnest(json_keys(tm)) AS term, tm
    FROM terms
), props AS (
    SELECT *, json_extract(tm, '$."' || term || '"') AS v FROM kv
), merged AS (
    SELECT model_id, culture_name, ek, table_name, property, lower(term) AS synonym,
           arg_max(json_extract_string(v, '$.Type'), pos) FILTER (WHERE json_extract_string(v, '$.Type') IS NOT NULL) AS type,
           arg_max(json_extract_string(v, '$.State'), pos) FILTER (WHERE json_extract_string(v, '$.State') IS NOT NULL) AS state,
           arg_max(json_extract_string(v, '$.Weight'), pos) FILTER (WHERE json_extract_string(v, '$.Weight') IS NOT NULL) AS weight,
           arg_max(json_extract_string(v, '$.LastModified'), pos)
               FILTER (WHERE json_extract_string(v, '$.LastModified') IS NOT NULL) AS last_modified
    FROM props GROUP BY ALL
), objs AS (
    SELECT model_id, json_extract_string(t, '$.name') AS table_name, unnest(json_extract_string(t, '$.measures[*].name')) AS o,
           0 AS rank FROM tables_
    UNION ALL
    SELECT model_id, json_extract_string(t, '$.name'), unnest(json_extract_string(t, '$.columns[*].name')), 1 FROM tables_
    UNION ALL
    SELECT model_id, json_extract_string(t, '$.name'), unnest(json_extract_string(t, '$.hierarchies[*].name')), 2
    FROM tables_
), kinds AS (
    SELECT model_id, table_name, o, min(rank) AS rank FROM objs GROUP BY ALL
)
SELECT m.model_id, culture_name, m.table_name, coalesce(property, m.table_name) AS object_name,
       CASE WHEN property IS NULL THEN 'Table' ELSE ['Measure', 'Column', 'Hierarchy'][k.rank + 1] END AS object_type,
       synonym, type, state, coalesce(CAST(weight AS DECIMAL(10,2)), 0.00::DECIMAL(10,2)) AS weight,
       CAST(last_modified AS TIMESTAMPTZ) AS last_modified
FROM merged m LEFT JOIN kinds k ON k.model_id = m.model_id AND k.table_name = m.table_name AND k.o = m.property

WITH ok AS (
    SELECT workspace_id, item_id, body FROM service_responses
    WHERE endpoint = 'lakehouse_tables' AND status_code = 200 AND json_valid(body)
), t AS (SELECT workspace_id, item_id, unnest(json_extract(body, '$.data[*]')) AS t FROM ok)
SELECT DISTINCT workspace_id, item_id AS lakehouse_id, json_extract_string(t, '$.name') AS table_name,
       json_extract_string(t, '$.type') AS table_type, json_extract_string(t, '$.location') AS location,
       json_extract_string(t, '$.format') AS format
FROM t

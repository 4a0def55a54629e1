WITH ok AS (
    SELECT response_id, body FROM service_responses
    WHERE endpoint = 'dataflow_storage_accounts' AND status_code = 200 AND json_valid(body)
), a AS (SELECT response_id, unnest(json_extract(body, '$.value[*]')) AS a FROM ok)
SELECT response_id, CAST(json_extract(a, '$.id') AS BIGINT) AS account_id,
       json_extract_string(a, '$.name') AS account_name, CAST(json_extract(a, '$.isEnabled') AS BOOLEAN) AS is_enabled
FROM a

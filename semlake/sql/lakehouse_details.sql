WITH ok AS (
    SELECT item_id, workspace_id, body FROM service_responses
    WHERE endpoint = 'lakehouse' AND status_code = 200 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, response_id) = 1
), f AS (
    SELECT item_id AS lakehouse_id, json_extract_string(body, '$.displayName') AS lakehouse_name, workspace_id,
           json_extract_string(body, '$.properties.oneLakeTablesPath') AS tables_path,
           json_extract_string(body, '$.properties.oneLakeFilesPath') AS files_path,
           json_extract_string(body, '$.properties.sqlEndpointProperties.connectionString') AS connection_string,
           json_extract_string(body, '$.properties.sqlEndpointProperties.id') AS endpoint_id,
           json_extract_string(body, '$.properties.sqlEndpointProperties.provisioningStatus') AS provisioning_status
    FROM ok
)
SELECT lakehouse_id, lakehouse_name, f.workspace_id, w.workspace_name, tables_path, files_path, connection_string,
       endpoint_id, provisioning_status,
       'let' || chr(10) || chr(9) || 'database = Sql.Database("' || connection_string || '", "' || endpoint_id || '")'
           || chr(10) || 'in' || chr(10) || chr(9) || 'database' AS connection_expression
FROM f LEFT JOIN workspaces w USING (workspace_id)

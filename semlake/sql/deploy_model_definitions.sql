WITH latest AS (
    SELECT workspace_id, model_name,
           arg_max({'c': compatibility_level}, (requested_at, request_id)).c AS compatibility_level
    FROM change_requests WHERE action = 'create_blank_model' GROUP BY ALL
), j AS (
    SELECT workspace_id, model_name, CAST(coalesce(compatibility_level, 1604) AS INTEGER) AS compatibility_level,
           CAST(json_object('name', model_name, 'compatibilityLevel', CAST(coalesce(compatibility_level, 1604) AS INTEGER),
                            'model', json_object('culture', 'en-US',
                                                 'defaultPowerBIDataSourceVersion', 'powerBI_V3')) AS VARCHAR)
               AS model_json
    FROM latest
)
SELECT workspace_id, model_name, compatibility_level, model_json, to_base64(encode(model_json)) AS model_payload,
       to_base64(encode('{"version": "1.0", "settings": {}}')) AS settings_payload
FROM j

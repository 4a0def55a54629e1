WITH reqs AS (
    SELECT * FROM change_requests WHERE action = 'rebind_report'
), rep AS (
    SELECT workspace_id, display_name, min(item_id) AS item_id FROM catalog_items WHERE item_type = 'Report' GROUP BY ALL
), mdl AS (
    SELECT workspace_id, display_name, min(item_id) AS item_id FROM catalog_items WHERE item_type = 'SemanticModel'
    GROUP BY ALL
)
SELECT r.request_id, rep.item_id AS report_id, mdl.item_id AS target_model_id,
       CASE WHEN rep.item_id IS NULL THEN 'report_not_found' WHEN mdl.item_id IS NULL THEN 'model_not_found'
            ELSE 'rebound' END AS outcome
FROM reqs r
LEFT JOIN rep ON rep.workspace_id = r.workspace_id AND rep.display_name = r.report_name
LEFT JOIN mdl ON mdl.workspace_id = r.workspace_id AND mdl.display_name = r.target_model_name

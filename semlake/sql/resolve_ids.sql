WITH wanted AS (
    SELECT DISTINCT workspace_id, model_name FROM change_requests
), cand AS (
    SELECT DISTINCT workspace_id, display_name, item_id FROM catalog_items WHERE item_type = 'SemanticModel'
)
SELECT w.workspace_id, w.model_name, min(c.item_id) AS model_id, count(DISTINCT c.item_id) AS match_count
FROM wanted w LEFT JOIN cand c ON c.workspace_id = w.workspace_id AND c.display_name = w.model_name
GROUP BY w.workspace_id, w.model_name

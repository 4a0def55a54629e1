SELECT DISTINCT item_id, workspace_id, display_name, model_id
FROM catalog_items WHERE item_type = 'Report'

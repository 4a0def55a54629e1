WITH items AS (SELECT DISTINCT workspace_id, item_type, item_id FROM catalog_items)
SELECT i.workspace_id, w.workspace_name, i.item_type, count(*) AS item_count
FROM items i LEFT JOIN workspaces w USING (workspace_id)
GROUP BY ALL

SELECT w.workspace_id, w.workspace_name, c.capacity_id, c.sku, c.region, c.state AS capacity_state
FROM workspaces w JOIN capacities c ON upper(c.capacity_id) = upper(w.capacity_id)

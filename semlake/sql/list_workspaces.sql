SELECT workspace_id, workspace_name, capacity_id, workspace_type, state
FROM workspaces ORDER BY workspace_name, workspace_id

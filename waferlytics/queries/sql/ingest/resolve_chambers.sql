SELECT chamber.node_id, tool || '/' || node_text AS tool_chamber
FROM equipment_nodes AS chamber LEFT JOIN ${list_tools} AS tools ON parent_id = tools.node_id
WHERE node_type = 'chamber'

SELECT node_id, node_text AS tool FROM equipment_nodes WHERE node_type IN ('tool', 'importedtool')

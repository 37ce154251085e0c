SELECT jid, tool_chamber, min(node_id) AS node_id, start_time,
    'tickdata_' || strftime(start_time, '%Y%m%d%H%M%S') || '_' || replace(pjid, '/', '_') || '_'
        || wafer_id || '_' || load_port || '_' || slot || '.csv' AS file_name,
    strftime(start_time, '%Y') AS year, strftime(start_time, '%m') AS month,
    strftime(start_time, '%d') AS day, strftime(start_time, '%H') AS hour
FROM process_runs JOIN ${resolve_chambers} USING (tool_chamber)
GROUP BY ALL

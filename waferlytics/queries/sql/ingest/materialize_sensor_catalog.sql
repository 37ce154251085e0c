SELECT chambers.*, group_no, label, sensors, sensor_is_hsm
FROM (
    SELECT *, min(node_id) OVER (PARTITION BY split_part(tool_chamber, '/', 1)) AS source_node_id
    FROM ${resolve_chambers}
    WHERE tool_chamber IS NOT NULL
) AS chambers
LEFT JOIN ${flatten_sensor_json} AS answered ON answered.node_id = source_node_id

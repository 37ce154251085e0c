SELECT hour_start, tool_chamber, jids, sensors,
    list_transform(sensors, lambda raw_name: ${clean_name}) AS sensor_list
FROM ${runs_per_chamber_hour}
JOIN (
    SELECT tool_chamber, list(sensor ORDER BY sensor_no) AS sensors
    FROM ${select_process_sensors}
    GROUP BY tool_chamber
) USING (tool_chamber)

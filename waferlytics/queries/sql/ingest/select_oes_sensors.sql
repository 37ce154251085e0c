SELECT tool_chamber, sensor, sensor_no FROM ${selected_sensors} WHERE sensor_set = 'oes'

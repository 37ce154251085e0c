-- Without the id, whose value is arbitrary.
SELECT equipment_name, chamber_name, label AS chamber_type, sensor_list
FROM (SELECT DISTINCT equipment_name, chamber_name FROM ${named_ticks})
LEFT JOIN (FROM ${hourly_sensor_lists}
    WHERE batch_hour = (SELECT max(batch_hour) FROM landed_ticks))
    USING (equipment_name, chamber_name)
LEFT JOIN (FROM ${hourly_labels} WHERE is_last AND kind = 'chamber')
    ON name_1 = equipment_name AND name_2 = chamber_name

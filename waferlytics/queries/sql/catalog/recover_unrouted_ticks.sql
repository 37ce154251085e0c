WITH final_types AS MATERIALIZED ${type_lookup}, final_sensors AS (
    SELECT type_name, list_sort(list_distinct(flatten(list(sensor_list)))) AS sensor_list
    FROM final_types
    GROUP BY type_name
), dropped AS (
    SELECT * REPLACE (list_filter(readings, lambda e: isfinite(e.reading)) AS readings)
    FROM ${named_ticks}
    SEMI JOIN (SELECT * FROM ${route_ticks} WHERE type_name IS NULL)
        USING (batch_hour, equipment_name, chamber_name, system_recipe, process_recipe)
), recovered AS MATERIALIZED (
    SELECT *, list_transform(
        list_transform(readings, lambda e: e.sensor), lambda raw_name: ${clean_name}
    ) AS names
    FROM dropped
    JOIN (SELECT * EXCLUDE (sensor_list) FROM final_types)
        USING (equipment_name, chamber_name, system_recipe, process_recipe)
    JOIN final_sensors USING (type_name)
)
SELECT jid, wafer_id, equipment_name, chamber_name, system_recipe, process_recipe, type_name,
    tick_time, step_no, seq_no,
    strftime(batch_hour, '%Y') AS year, strftime(batch_hour, '%m') AS month,
    strftime(batch_hour, '%d') AS day, strftime(batch_hour, '%H') AS hour,
    sensor_list AS sensors,
    list_transform(sensor_list, lambda s: readings[list_position(names, s)].reading) AS readings
FROM recovered

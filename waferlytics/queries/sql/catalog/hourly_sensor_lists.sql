-- Each chamber's sensor list as it stands after each delivered hour, once it has had a manifest.
WITH offers AS (
    SELECT equipment_name, chamber_name, active.batch_hour AS listed_at,
        list_transform(sensor_list, lambda raw_name: ${clean_name}) AS sensor_list
    FROM (SELECT DISTINCT batch_hour, equipment_name, chamber_name FROM ${named_ticks}) AS active
    JOIN sensor_manifests AS manifest
        ON manifest.batch_hour = active.batch_hour
            AND chamber_id = equipment_name || '/' || chamber_name
)
SELECT batch_hour, equipment_name, chamber_name, sensor_list
FROM (SELECT DISTINCT batch_hour FROM landed_ticks) JOIN offers ON listed_at <= batch_hour
QUALIFY 1 = row_number() OVER (
    PARTITION BY batch_hour, equipment_name, chamber_name
    ORDER BY listed_at DESC, list_transform(sensor_list, lambda s: coalesce('+' || s, ''))
        DESC NULLS LAST
)

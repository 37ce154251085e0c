SELECT tool_chamber, sensor, count(*) AS entries, count(reading) AS filled, filled > 0 AS is_live,
    min(batch_hour) FILTER (reading IS NOT NULL) AS first_live_hour,
    max(batch_hour) FILTER (reading IS NOT NULL) AS last_live_hour
FROM ${tick_entries}
GROUP BY tool_chamber, sensor

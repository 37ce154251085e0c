-- The report of a finished backfill over all hours.
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(batch_hour)), max(batch_hour),
        INTERVAL 1 HOUR))
        AS hour_start
    FROM landed_ticks
), routed AS (
    SELECT date_trunc('hour', batch_hour) AS hour_start, sum(ticks)::BIGINT AS ticks_read,
        (sum(ticks) FILTER (type_name IS NOT NULL))::BIGINT AS ticks_written,
        count(DISTINCT type_name) AS types_written
    FROM ${route_ticks}
    GROUP BY ALL
), logged AS (
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS runs_logged
    FROM ${merge_operation_log}
    GROUP BY ALL
)
SELECT hour_start, if(ticks_read IS NULL, 'no_data', 'done') AS status,
    coalesce(ticks_read, 0) AS ticks_read, coalesce(ticks_written, 0) AS ticks_written,
    coalesce(types_written, 0) AS types_written, coalesce(runs_logged, 0) AS runs_logged
FROM calendar LEFT JOIN routed USING (hour_start) LEFT JOIN logged USING (hour_start)

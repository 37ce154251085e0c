WITH latest AS (SELECT jid, max(batch_hour) AS batch_hour FROM landed_ticks GROUP BY jid),
series AS (
    SELECT DISTINCT jid, step_no, sensor, epoch_us(tick_time) AS t, arg_min(reading, place) AS v
    FROM ${tick_entries} JOIN latest USING (jid, batch_hour)
    WHERE step_no IS NOT NULL AND tick_time IS NOT NULL AND reading IS NOT NULL
    GROUP BY row_no, jid, step_no, sensor, tick_time
), strips AS (
    SELECT *, (t - lag(t) OVER in_order) / 1e6 * (v + lag(v) OVER in_order) / 2 AS strip
    FROM series
    WINDOW in_order AS (PARTITION BY jid, step_no, sensor ORDER BY t, v)
)
SELECT jid, step_no, sensor, count(*) AS n, avg(v) AS stat_avg, min(v) AS stat_min,
    max(v) AS stat_max, max(v) - min(v) AS stat_range, stddev_samp(v) AS stat_stddev,
    median(v) AS stat_median, (max(t) - min(t)) / 1e6 AS step_length,
    coalesce(sum(strip), 0) AS stat_area
FROM strips
GROUP BY ALL

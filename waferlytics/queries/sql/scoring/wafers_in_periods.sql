-- wafer_params with each wafer's period and the five edges of the periods.
WITH timed AS (
    SELECT *, CASE WHEN isfinite(step10_rf_hours_avg) THEN step10_rf_hours_avg END AS rf_hours
    FROM wafer_params
), edged AS (
    SELECT *, (SELECT quantile_cont(rf_hours, [0, 0.25, 0.5, 0.75, 1]) FROM timed) AS edges
    FROM timed
)
SELECT *,
    (rf_hours > edges[2])::INT + (rf_hours > edges[3])::INT + (rf_hours > edges[4])::INT AS time_cut
FROM edged

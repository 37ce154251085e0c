WITH wafers AS ${wafer_observations}, levelled AS (
    SELECT *, 'tool_chamber' AS factor, tool_chamber AS factor_level FROM wafers
    UNION ALL SELECT *, 'time_cut', time_cut::VARCHAR FROM wafers
)
SELECT parameter, factor, factor_level, wafer_id, carrier_id,
    x - avg(x) OVER same AS x_norm, y - avg(y) OVER same AS y_norm,
    x - median(x) OVER same AS x_norm_median, y - median(y) OVER same AS y_norm_median
FROM levelled
WHERE factor_level IS NOT NULL
WINDOW same AS (PARTITION BY parameter, factor, factor_level)

-- One row per wafer, factor and variable: the response or a parameter.
WITH cells AS (
    SELECT variable, wafer_id, tool_chamber, time_cut,
        CASE WHEN isfinite(cell) THEN cell END AS value
    FROM ${wafers_in_periods}
    UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS('^(step.*|response)$')))
)
SELECT variable, wafer_id, 'tool_chamber' AS factor, tool_chamber AS factor_level, value FROM cells
UNION ALL SELECT variable, wafer_id, 'time_cut', time_cut::VARCHAR, value FROM cells

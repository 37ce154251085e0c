-- One row per wafer and parameter, with null for values that aren't finite.
SELECT parameter, wafer_id, carrier_id, tool_chamber, start_time, time_cut,
    CASE WHEN isfinite(cell) THEN cell END AS x,
    CASE WHEN isfinite(response) THEN response END AS y
FROM ${wafers_in_periods} UNPIVOT INCLUDE NULLS (cell FOR parameter IN (COLUMNS('^step')))

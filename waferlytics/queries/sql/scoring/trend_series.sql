SELECT parameter, tool_chamber,
    row_number() OVER (
        PARTITION BY parameter, tool_chamber
        ORDER BY start_time, wafer_id, x NULLS LAST, y NULLS LAST
    ) AS point_no,
    start_time, wafer_id, x, y
FROM ${wafer_observations}
WHERE tool_chamber IS NOT NULL AND start_time IS NOT NULL

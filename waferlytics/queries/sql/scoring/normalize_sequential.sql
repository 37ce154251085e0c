WITH by_chamber AS (
    SELECT * REPLACE (x - avg(x) OVER chamber AS x, y - avg(y) OVER chamber AS y)
    FROM ${wafer_observations}
    WHERE tool_chamber IS NOT NULL
    WINDOW chamber AS (PARTITION BY parameter, tool_chamber)
)
SELECT parameter, wafer_id, carrier_id, tool_chamber, time_cut,
    x - avg(x) OVER period AS x_norm, y - avg(y) OVER period AS y_norm
FROM by_chamber
WHERE carrier_id IS NOT NULL AND time_cut IS NOT NULL
WINDOW period AS (PARTITION BY parameter, time_cut)

SELECT parameter, wafer_id, carrier_id,
    x - avg(x) OVER lot AS wlot_x, y - avg(y) OVER lot AS wlot_y
FROM ${wafer_observations}
WHERE carrier_id IS NOT NULL
WINDOW lot AS (PARTITION BY parameter, carrier_id)

-- The points of the three levels with their chamber, including those that lack x or y.
WITH in_lots AS (
    SELECT *, avg(x) OVER lot AS lot_x, avg(y) OVER lot AS lot_y
    FROM ${wafer_observations}
    WHERE carrier_id IS NOT NULL
    WINDOW lot AS (PARTITION BY parameter, carrier_id)
)
SELECT parameter, 'wafer' AS level, tool_chamber AS factor_level, carrier_id, wafer_id, x, y
FROM in_lots
UNION ALL SELECT parameter, 'within_lot', tool_chamber, carrier_id, wafer_id, x - lot_x, y - lot_y
FROM in_lots
UNION ALL SELECT parameter, 'lot', tool_chamber, carrier_id, NULL, max(lot_x), max(lot_y)
FROM in_lots GROUP BY parameter, tool_chamber, carrier_id

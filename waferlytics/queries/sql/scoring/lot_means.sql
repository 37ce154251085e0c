SELECT parameter, carrier_id, count(*) AS wafers, avg(x) AS lot_x, avg(y) AS lot_y
FROM ${wafer_observations}
WHERE carrier_id IS NOT NULL
GROUP BY ALL

SELECT parameter, count(x) AS present, count(*) - count(x) AS missing, count(x + y) AS pairs,
    count(x) = 0 AS all_missing, count(DISTINCT x + 0.0) = 1 AS single_valued
FROM ${wafer_observations}
GROUP BY parameter

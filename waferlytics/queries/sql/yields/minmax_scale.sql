WITH cells AS (
    SELECT origin, wafer_id, feature, CASE WHEN isfinite(cell) THEN cell END AS raw_value
    FROM (
        SELECT 'yield_wafers' AS origin, * FROM yield_wafers
        UNION ALL BY NAME SELECT 'new_wafers' AS origin, * FROM new_wafers
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('avg_|std_')))
), ranges AS (
    SELECT feature, min(raw_value) AS lo, max(raw_value) AS hi
    FROM cells
    WHERE origin = 'yield_wafers'
    GROUP BY feature
)
SELECT cells.*, (raw_value - lo) / if(hi = lo, 1, hi - lo) AS scaled
FROM cells LEFT JOIN ranges USING (feature)

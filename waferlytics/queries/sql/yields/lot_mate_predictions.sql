SELECT wafer_id, lot_id, yield_pct, label,
    avg(label) OVER (
        PARTITION BY lot_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
            EXCLUDE CURRENT ROW
    ) AS prediction
FROM (
    SELECT *, ln(100.1 - yield_pct) AS label
    FROM yield_wafers
    WHERE lot_id IS NOT NULL AND isfinite(yield_pct) AND yield_pct < 100.1
)
QUALIFY prediction IS NOT NULL

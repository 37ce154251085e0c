WITH RECURSIVE cells AS MATERIALIZED ${feature_cells}, still_left AS (
    SELECT row_no, position FROM cells WHERE position = 1
    UNION ALL
    SELECT row_no, position + 1
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER () AS q1, quantile_cont(value, 0.75) OVER () AS q3
        FROM still_left JOIN cells USING (row_no, position)
    )
    WHERE value BETWEEN q1 - 6 * (q3 - q1) - 1e-9 AND q3 + 6 * (q3 - q1) + 1e-9
)
SELECT wafer_id, lot_id, tested_at, product_code
FROM still_left JOIN cells USING (row_no)
WHERE cells.position = 1 AND still_left.position > (SELECT max(position) FROM cells)

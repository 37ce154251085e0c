-- Every finite value with the quartiles of its factor level, and whether it is inside the fences.
SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER same AS q1, median(value) OVER same AS median,
        quantile_cont(value, 0.75) OVER same AS q3
    FROM ${wafer_variables}
    WHERE factor_level IS NOT NULL AND value IS NOT NULL
    WINDOW same AS (PARTITION BY variable, factor, factor_level)
)

WITH observations AS (
    SELECT parameter AS item, 'all' AS lot, NULL::VARCHAR AS grp, x, y FROM ${wafer_observations}
), items AS (
    SELECT item, max(abs(x)) AS x_scale, max(abs(y)) AS y_scale FROM observations GROUP BY item
)
SELECT item AS parameter, n, r, pval, slope, intercept, r2, greatest(n - 2, 0) AS degrees_of_freedom
FROM ${level_fits}
WHERE level = 'wafer'

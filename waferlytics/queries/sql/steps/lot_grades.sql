-- Grades per step, indicator and factor. The enclosing query supplies graded_rows: the rows of
-- step_values that have a value, each with its lot.
WITH levelled AS (
    SELECT *, 'none' AS factor, '' AS factor_level FROM graded_rows
    UNION ALL SELECT *, 'UniqueModule', module FROM graded_rows
    UNION ALL SELECT *, 'TimePeriod', time_period::VARCHAR FROM graded_rows
), observations AS (
    SELECT [process_step, indicator, factor] AS item,
        CASE WHEN lot IS NOT NULL THEN [lot, factor_level] END AS lot, NULL::VARCHAR AS grp,
        x - if(factor = 'none', 0, avg(x) OVER same) AS x,
        y - if(factor = 'none', 0, avg(y) OVER same) AS y
    FROM levelled
    WINDOW same AS (PARTITION BY process_step, indicator, factor, factor_level)
), items AS (
    SELECT [process_step, indicator, factor] AS item, max(abs(x)) AS x_scale, max(abs(y)) AS y_scale
    FROM levelled
    GROUP BY ALL
), fits AS (
    SELECT item, level, sigma, x_varies, any_slope AS slope,
        if(n = 2, (NOT y_varies)::DOUBLE, pval) AS pval, if(n = 2, y_varies::DOUBLE, r2) AS r2
    FROM ${level_fits}
), sides AS (
    SELECT w.item, w AS wafer, l AS lots, wl AS inside,
        w.x_varies AND l.x_varies AND wl.x_varies AND w.pval + l.pval + wl.pval IS NOT NULL
            AS usable,
        2 * wl.sigma / (l.sigma + 2 * wl.sigma) AS ratio,
        least(2 / 3, greatest(1 / 3, ratio)) AS a
    FROM fits w JOIN fits l ON w.item = l.item JOIN fits wl ON w.item = wl.item
    WHERE w.level = 'wafer' AND l.level = 'lot' AND wl.level = 'within_lot'
)
SELECT item[1] AS process_step, item[2] AS indicator, item[3] AS factor,
    CASE
        WHEN NOT usable THEN 0
        WHEN lots.slope * inside.slope > 0 AND lots.pval < 0.2 AND inside.pval < 0.2
            THEN 1 - ((1 - a) * lots.pval + a * inside.pval) / 0.2
        WHEN ratio < 0.2 THEN least(1, 2 * lots.r2 * (1 - least(1, lots.pval / 0.1)))
        WHEN ratio > 0.8 THEN least(1, 5 * inside.r2 * (1 - least(1, inside.pval / 0.1)))
        ELSE 0
    END AS grade,
    if(usable, wafer.pval, 1) AS pval, if(usable, wafer.slope, 0) AS slope,
    if(usable, lots.pval, 1) AS pval_l, if(usable, lots.slope, 0) AS slope_l,
    if(usable, inside.pval, 1) AS pval_wl, if(usable, inside.slope, 0) AS slope_wl
FROM sides

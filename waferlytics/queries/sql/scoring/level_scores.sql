-- The score of every item of fits, which the enclosing query takes from level_fits.
WITH sides AS (
    SELECT w.item, w AS wafer, l AS lots, wl AS inside,
        l.pval IS NOT NULL AND wl.pval IS NOT NULL AS usable,
        CASE WHEN w.any_x_varies THEN 2 * l.sigma / (l.sigma + 2 * wl.sigma) END AS ratio,
        least(2 / 3, greatest(1 / 3, ratio)) AS a
    FROM fits w JOIN fits l ON w.item = l.item JOIN fits wl ON w.item = wl.item
    WHERE w.level = 'wafer' AND l.level = 'lot' AND wl.level = 'within_lot'
        AND w.grp IS NULL AND l.grp IS NULL AND wl.grp IS NULL
)
SELECT item,
    CASE
        WHEN NOT usable THEN 0
        WHEN lots.slope * inside.slope > 0 AND lots.pval < 0.2 AND inside.pval < 0.2
            THEN 1 - ((1 - a) * lots.pval + a * inside.pval) / 0.2
        WHEN ratio > 0.8 THEN least(1, 5 * lots.r2 * (1 - least(1, inside.pval / 0.1)))
        ELSE 0
    END AS score,
    if(usable, wafer.pval, 1) AS pval, if(usable, wafer.r2, 0) AS r2,
    if(usable, wafer.slope, 0) AS slope,
    if(usable, lots.pval, 1) AS pval_l, if(usable, lots.r2, 0) AS r2_l,
    if(usable, lots.slope, 0) AS slope_l,
    if(usable, inside.pval, 1) AS pval_wl, if(usable, inside.r2, 0) AS r2_wl,
    if(usable, inside.slope, 0) AS slope_wl
FROM sides

-- Fits per item, group (null for all groups) and level. The enclosing query supplies
-- observations(item, lot, grp, x, y) and items(item, x_scale, y_scale), the largest raw values.
WITH in_lots AS (
    SELECT *, avg(x) OVER same_lot AS lot_x, avg(y) OVER same_lot AS lot_y
    FROM observations
    WHERE lot IS NOT NULL
    WINDOW same_lot AS (PARTITION BY item, lot)
), in_groups AS (
    SELECT * FROM in_lots WHERE grp IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS grp) FROM in_lots
), points AS (
    SELECT item, grp, 'wafer' AS level, x, y FROM in_groups
    UNION ALL SELECT item, grp, 'within_lot', x - lot_x, y - lot_y FROM in_groups
    UNION ALL SELECT item, grp, 'lot', max(lot_x), max(lot_y) FROM in_groups GROUP BY item, grp, lot
    UNION ALL SELECT item, NULL, unnest(['wafer', 'lot', 'within_lot']), NULL, NULL FROM items
), sums AS (
    SELECT item, grp, level,
        count(x + y) AS n,
        regr_avgy(y, x) AS mean_y,
        corr(y, x) AS pearson,
        regr_slope(y, x) AS line_slope,
        regr_intercept(y, x) AS line_intercept,
        stddev_samp(x) AS sigma,
        coalesce(max(x + 0 * y) - min(x + 0 * y) > 1e-11 * max(x_scale), false) AS x_varies,
        coalesce(max(y + 0 * x) - min(y + 0 * x) > 1e-11 * max(y_scale), false) AS y_varies,
        coalesce(max(x) - min(x) > 1e-11 * max(x_scale), false) AS any_x_varies
    FROM points JOIN items USING (item)
    GROUP BY ALL
), tested AS (
    SELECT *, x_varies AND y_varies AS sloped,
        CASE WHEN sloped THEN 1 - pearson * pearson END AS bx, (n - 2) / 2 AS ba, 0.5 AS bb
    FROM sums
)
SELECT item, grp, level, n,
    CASE WHEN n < 3 THEN 0 WHEN sloped THEN pearson END AS r,
    CASE WHEN n < 3 THEN 1 WHEN sloped THEN ${incomplete_beta} END AS pval,
    CASE WHEN n >= 3 AND sloped THEN line_slope ELSE 0 END AS slope,
    CASE WHEN n < 3 THEN 0 WHEN sloped THEN line_intercept ELSE mean_y END AS intercept,
    CASE WHEN n < 3 THEN 0 WHEN sloped THEN pearson * pearson WHEN y_varies THEN 0 ELSE 1 END AS r2,
    CASE WHEN sloped THEN line_slope WHEN x_varies THEN 0 END AS any_slope,
    sigma, x_varies, y_varies, any_x_varies
FROM tested

WITH observations AS (
    SELECT feature AS item, lot_id AS lot, NULL::VARCHAR AS grp, value AS x,
        CASE WHEN isfinite(yield_pct) AND yield_pct < 100.1 THEN ln(100.1 - yield_pct) END AS y
    FROM ${feature_cells}
), items AS (
    SELECT item, max(abs(x)) AS x_scale, max(abs(y)) AS y_scale FROM observations GROUP BY item
), fits AS ${level_fits}
SELECT item AS feature, * EXCLUDE (item) FROM ${level_scores}

WITH top AS MATERIALIZED ${top_parameters}, in_views AS (
    SELECT parameter, 'raw' AS view, carrier_id, wafer_id, tool_chamber AS group_name, x, y
    FROM ${wafer_observations}
    UNION ALL SELECT parameter, factor, carrier_id, wafer_id, factor_level, x_norm, y_norm
    FROM ${normalize_by_factor}
    UNION ALL SELECT parameter, 'both', carrier_id, wafer_id, tool_chamber, x_norm, y_norm
    FROM ${normalize_sequential}
), in_lots AS MATERIALIZED (
    SELECT *, avg(x) OVER lot AS lot_x, avg(y) OVER lot AS lot_y
    FROM in_views SEMI JOIN top USING (parameter)
    WHERE carrier_id IS NOT NULL
    WINDOW lot AS (PARTITION BY parameter, view, carrier_id)
), view_points AS MATERIALIZED (
    SELECT parameter, view, 'wafer' AS level, carrier_id, wafer_id, group_name, x, y FROM in_lots
    UNION ALL
    SELECT parameter, view, 'within_lot', carrier_id, wafer_id, group_name, x - lot_x, y - lot_y
    FROM in_lots
    UNION ALL SELECT parameter, view, 'lot', carrier_id, NULL, NULL, max(lot_x), max(lot_y)
    FROM in_lots GROUP BY parameter, view, carrier_id
), view_ranges AS (
    SELECT parameter, view, level, min(x) AS low, max(x) AS high
    FROM view_points
    WHERE x IS NOT NULL
    GROUP BY ALL
), marks AS (
    SELECT *, 'point' AS mark FROM view_points WHERE x IS NOT NULL AND y IS NOT NULL
    UNION ALL BY NAME
    SELECT parameter, view, level, 'line' AS mark, step::INT AS point_no,
        low + (high - low) * step / 49 AS x, intercept + slope * x AS y
    FROM ${parameter_drilldown}
    JOIN view_ranges USING (parameter, view, level), range(50) AS steps(step)
)
SELECT score_rank, parameter, view, level, mark, point_no, carrier_id, wafer_id, group_name, x, y
FROM marks JOIN top USING (parameter)

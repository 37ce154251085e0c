-- level_fits of every parameter under every view; an item is the list [parameter, view].
WITH raw AS ${wafer_observations}, observations AS (
    SELECT [parameter, 'none'] AS item, carrier_id AS lot, NULL::VARCHAR AS grp, x, y FROM raw
    UNION ALL SELECT [parameter, 'per tool_chamber'], carrier_id, tool_chamber, x, y FROM raw
    UNION ALL SELECT [parameter, 'per time_cut'], carrier_id, time_cut::VARCHAR, x, y FROM raw
    UNION ALL SELECT [parameter, factor], carrier_id, factor_level, x_norm, y_norm
    FROM ${normalize_by_factor}
    UNION ALL SELECT [parameter, 'both'], carrier_id, NULL, x_norm, y_norm
    FROM ${normalize_sequential}
), items AS (
    SELECT [parameter, view] AS item, max(abs(x)) AS x_scale, max(abs(y)) AS y_scale
    FROM raw, unnest([
        'none', 'per tool_chamber', 'per time_cut', 'tool_chamber', 'time_cut', 'both'
    ]) AS views(view)
    GROUP BY ALL
)
SELECT item[1] AS parameter, item[2] AS view, * FROM ${level_fits}

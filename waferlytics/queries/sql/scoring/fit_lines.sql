WITH ranges AS (
    SELECT parameter, level, min(x) AS low, max(x) AS high
    FROM ${level_points}
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT parameter, level, replace(view, 'per ', '') AS factor, coalesce(grp, '') AS factor_level,
    step::INT AS point_no, low + (high - low) * step / 49 AS x, intercept + slope * x AS y
FROM ${parameter_fits} JOIN ranges USING (parameter, level), range(50) AS steps(step)
WHERE view = 'none' OR view LIKE 'per %' AND grp IS NOT NULL

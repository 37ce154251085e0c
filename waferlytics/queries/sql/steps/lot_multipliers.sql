-- Slope votes per step, indicator and factor, from graded_rows as in lot_grades.
WITH by_module AS (
    SELECT * REPLACE (x - avg(x) OVER same AS x, y - avg(y) OVER same AS y)
    FROM graded_rows
    WINDOW same AS (PARTITION BY process_step, indicator, module)
), observations AS (
    SELECT [process_step, indicator, 'UniqueModule'] AS item, [lot, module] AS lot, module AS grp,
        x, y
    FROM by_module
    UNION ALL
    SELECT [process_step, indicator, 'TimePeriod'], [lot, time_period::VARCHAR],
        time_period::VARCHAR, x - avg(x) OVER period, y - avg(y) OVER period
    FROM by_module
    WINDOW period AS (PARTITION BY process_step, indicator, time_period)
), items AS (
    SELECT [process_step, indicator, factor] AS item, max(abs(x)) AS x_scale, max(abs(y)) AS y_scale
    FROM graded_rows, unnest(['UniqueModule', 'TimePeriod']) AS factors(factor)
    GROUP BY ALL
), fits AS ${level_fits}, counted AS (
    SELECT pooled.item,
        count(*) FILTER (part.level = 'wafer' AND part.n > 1) AS levels,
        count(*) FILTER (
            part.any_slope * pooled.any_slope > 0
                AND abs(part.any_slope) > 0.05 * abs(pooled.any_slope)
        ) AS agreeing,
        bool_and(pooled.x_varies) AND count(DISTINCT part.grp) > 1 AND levels > 0 AS held
    FROM fits AS pooled JOIN fits AS part ON pooled.item = part.item
    WHERE pooled.grp IS NULL AND pooled.level = 'wafer' AND part.grp IS NOT NULL
    GROUP BY pooled.item
)
SELECT item[1] AS process_step, item[2] AS indicator, item[3] AS factor, levels,
    if(held, agreeing, 0) AS votes, if(held, agreeing / (2 * levels), 0.75) AS multiplier
FROM counted

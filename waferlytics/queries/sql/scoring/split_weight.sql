WITH fits AS ${parameter_fits}, counted AS (
    SELECT pooled.item[1] AS parameter, pooled.item[2] AS factor, pooled.slope AS pooled_slope,
        count(DISTINCT fits.grp) AS levels,
        count(*) FILTER (
            fits.grp IS NOT NULL AND fits.slope * pooled.slope > 0
            AND abs(fits.slope) > 0.05 * abs(pooled.slope)
        ) AS votes
    FROM ${level_scores} AS pooled JOIN fits ON pooled.item = fits.item
    WHERE fits.view IN ('tool_chamber', 'time_cut')
    GROUP BY ALL
)
SELECT *, if(levels = 0, 0.75, votes / (3 * levels)) AS weight FROM counted

-- Correlations of every two indicators of a step over their shared rows, raw and centred by module.
WITH all_values AS MATERIALIZED ${step_values},
graded_rows AS (SELECT *, lot_id AS lot FROM all_values WHERE x IS NOT NULL),
rankings AS MATERIALIZED ${lot_rankings},
centred AS (
    SELECT process_step, indicator, row_no, x, y,
        x - avg(x) OVER same AS cx, y - avg(y) OVER same AS cy
    FROM all_values
    WINDOW same AS (PARTITION BY process_step, indicator, module)
    QUALIFY x IS NOT NULL
), pairs AS (
    SELECT a.process_step, a.indicator, b.indicator AS other, count(*) AS n,
        CASE WHEN max(a.x) > min(a.x) AND max(b.x) > min(b.x) THEN corr(a.x, b.x) END AS raw_r,
        CASE WHEN max(a.y) > min(a.y) THEN corr(b.x, b.y) END AS other_raw_r,
        max(a.cx) - min(a.cx) > 1e-11 * max(abs(a.x))
            AND max(b.cx) - min(b.cx) > 1e-11 * max(abs(b.x))
            AND max(a.cy) - min(a.cy) > 1e-11 * max(abs(a.y)) AS all_vary,
        corr(a.cx, a.cy) AS p, corr(b.cx, b.cy) AS q, corr(a.cx, b.cx) AS r
    FROM centred a JOIN centred b ON a.process_step = b.process_step AND a.row_no = b.row_no
    GROUP BY ALL
)
SELECT pairs.*, own AS own, theirs AS theirs
FROM pairs
JOIN rankings own ON own.process_step = pairs.process_step AND own.indicator = pairs.indicator
JOIN rankings theirs ON theirs.process_step = pairs.process_step AND theirs.indicator = pairs.other

WITH cells AS (
    SELECT * REPLACE (CASE WHEN factor_level IS NOT NULL THEN value END AS value)
    FROM ${wafer_variables}
), centred AS (
    SELECT *, avg(value) OVER (PARTITION BY variable, factor) AS overall,
        avg(value) OVER same AS mean, max(value) OVER same > min(value) OVER same AS scattered
    FROM cells
    WINDOW same AS (PARTITION BY variable, factor, factor_level)
), sums AS (
    SELECT variable, factor, count(value) AS n,
        count(DISTINCT factor_level) FILTER (value IS NOT NULL) AS k,
        sum((mean - overall) ** 2) FILTER (value IS NOT NULL) AS ss_between,
        sum((value - mean) ** 2) AS ss_within,
        k > 1 AND n > k AND max(value) > min(value) AS testable,
        bool_or(scattered) AS any_scattered,
        CASE WHEN any_scattered THEN ss_within / (ss_within + ss_between) END AS bx,
        (n - k) / 2 AS ba, (k - 1) / 2 AS bb
    FROM centred
    GROUP BY variable, factor
)
SELECT variable, factor, n, k,
    CASE WHEN testable AND any_scattered THEN ss_between / (k - 1) / (ss_within / (n - k)) END
        AS f_stat,
    CASE WHEN testable THEN if(any_scattered, ${incomplete_beta}, 0) END AS pval
FROM sums

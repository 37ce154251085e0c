SELECT process_step, indicator AS main_ind, other AS correlated_ind, raw_r AS r_val,
    abs(raw_r) AS r_mag, ${incomplete_beta} AS pval, 'response' AS response_name
FROM (
    SELECT *, 1 - other_raw_r ** 2 AS bx, (n - 2) / 2 AS ba, 0.5 AS bb
    FROM ${indicator_pairs}
    WHERE own.class <> '' AND other <> indicator AND raw_r IS NOT NULL
)
QUALIFY r_mag > 0.8
    OR row_number() OVER (PARTITION BY process_step, indicator ORDER BY round(r_mag, 6) DESC,
        other) <= 6

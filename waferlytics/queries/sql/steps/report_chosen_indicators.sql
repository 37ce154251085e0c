-- The other statements, run on a mapping from which the unchosen indicators are gone.
WITH whole_mapping AS (SELECT * FROM step_columns), step_columns AS (
    SELECT * FROM whole_mapping
    WHERE column_type IS DISTINCT FROM 'indicator'
        OR NOT starts_with(column_title, 'clean_')
        AND column_title NOT IN ('etch_pressure_meant', 'etch_valve_meant')
), neighbor_lists AS (
    SELECT process_step, main_ind AS indicator, list_sort(list(correlated_ind)) AS neighbors
    FROM ${correlated_neighbors}
    GROUP BY ALL
)
SELECT process_step, indicator,
    row_number() OVER (PARTITION BY process_step ORDER BY round(grade, 6) DESC, indicator)::INT
        AS step_rank,
    grade, class, note, nebr, nebr_infl, nebr_infl_red, coalesce(neighbors, []) AS neighbors
FROM ${step_correlation_report} LEFT JOIN neighbor_lists USING (process_step, indicator)

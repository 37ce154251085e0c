-- Class, note, grades and rank per step and indicator, from graded_rows as in lot_grades.
WITH labelled AS (
    SELECT *, max(grade) FILTER (factor = 'none') OVER (PARTITION BY process_step, indicator)
        AS base,
        CASE
            WHEN factor = 'none'
                THEN CASE WHEN base > 0.5 THEN 'Strong' WHEN base > 0 THEN 'Marginal' END
            WHEN grade < 0.5 * base THEN 'Confounded'
            WHEN grade > 2 * (0.1 + base) THEN 'Disguised'
        END AS label,
        list_position(['none', 'UniqueModule', 'TimePeriod'], factor) AS place
    FROM ${lot_grades} LEFT JOIN ${lot_multipliers} USING (process_step, indicator, factor)
), combined AS (
    SELECT process_step, indicator,
        max(base) AS base_grade, min(grade) AS adj_grade, max(grade) AS best_grade,
        coalesce(string_agg(label, '/' ORDER BY place), '') AS class,
        coalesce(string_agg(' ' || label || ' by ' || factor,
            '' ORDER BY place) FILTER (place > 1), '')
            AS note,
        if(best_grade > 0, (0.5 + 0.5 * best_grade) ** 2 * product(multiplier), 0)
            AS grade_unweighted,
        CASE
            WHEN indicator LIKE '%meant%' THEN 1 WHEN indicator LIKE '%min%' THEN 0.9
            WHEN indicator LIKE '%max%' THEN 0.9 WHEN indicator LIKE '%stddev%' THEN 0.5
            WHEN indicator LIKE '%area%' THEN 0.7 WHEN indicator LIKE '%duration%' THEN 1
            WHEN indicator LIKE '%median%' THEN 0.7 WHEN indicator LIKE '%range%' THEN 0.8 ELSE 1
        END::DOUBLE AS weight
    FROM labelled
    GROUP BY process_step, indicator
)
SELECT *, grade_unweighted * weight AS grade,
    row_number() OVER (
        PARTITION BY process_step ORDER BY round(grade_unweighted * weight, 6) DESC, indicator
    )::INT AS step_rank
FROM combined

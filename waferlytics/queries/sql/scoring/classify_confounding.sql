WITH scores AS (
    SELECT *, max(score) FILTER (factor = 'none') OVER (PARTITION BY parameter) AS base,
        CASE
            WHEN factor = 'none'
                THEN CASE WHEN base > 0.5 THEN 'Strong' WHEN base > 0 THEN 'Marginal' END
            WHEN score < 0.5 * base THEN 'Confounded'
            WHEN score > 2 * (0.1 + base) THEN 'Disguised'
        END AS label,
        list_position(['none', 'tool_chamber', 'time_cut'], factor) AS place
    FROM ${significance_score}
)
SELECT parameter, max(base) AS base_score,
    max(score) FILTER (place = 2) AS chamber_score, max(score) FILTER (place = 3) AS period_score,
    min(score) AS adj_score, max(score) AS best_score,
    coalesce(string_agg(label, '/' ORDER BY place), '') AS class,
    coalesce(string_agg(label || ' by ' || factor || ' ', '' ORDER BY place) FILTER (place > 1), '')
        AS note
FROM scores
GROUP BY parameter

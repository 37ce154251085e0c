WITH votes AS (
    SELECT parameter, product(weight) AS vote FROM ${split_weight} GROUP BY parameter
), joined AS (
    SELECT * EXCLUDE (score),
        if(best_score > 0, (0.5 + 0.5 * best_score) ** 2 * vote, 0) AS score_unweighted
    FROM ${significance_score}
    JOIN ${classify_confounding} USING (parameter)
    JOIN votes USING (parameter)
    WHERE factor = 'none'
)
SELECT parameter,
    score_unweighted * CASE split_part(parameter, '_', -1)
        WHEN 'min' THEN 0.9 WHEN 'max' THEN 0.9 WHEN 'stddev' THEN 0.5 WHEN 'area' THEN 0.7
        WHEN 'median' THEN 0.7 WHEN 'range' THEN 0.8 ELSE 1
    END AS score,
    pval, r2, slope, pval_l, r2_l, slope_l, pval_wl, r2_wl, slope_wl,
    class, note, adj_score, best_score, base_score, score_unweighted
FROM joined

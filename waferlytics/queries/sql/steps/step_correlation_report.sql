WITH graded_rows AS ${values_by_lot}
SELECT process_step, indicator, ranked.grade, nebr_infl, nebr_infl_red, class, note,
    grade_unweighted,
    pval, pval_l, pval_wl, slope, slope_l, slope_wl, nebr, 'response' AS response_name
FROM ${lot_rankings} AS ranked
JOIN ${lot_grades} USING (process_step, indicator)
JOIN ${first_duplicate} USING (process_step, indicator)
JOIN ${influence_neighbors} USING (process_step, indicator)
WHERE factor = 'none'

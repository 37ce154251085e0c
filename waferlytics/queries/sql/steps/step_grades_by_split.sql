WITH graded_rows AS (
    SELECT * REPLACE (length(split_group) || ':' || split_group || lot_id AS lot)
    FROM ${values_by_lot}
)
SELECT process_step, indicator, class, note, grade_unweighted, grade, step_rank
FROM ${lot_rankings}

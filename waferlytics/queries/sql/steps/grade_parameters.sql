WITH graded_rows AS ${values_by_lot}
SELECT * EXCLUDE (weight, grade, step_rank) FROM ${lot_rankings}

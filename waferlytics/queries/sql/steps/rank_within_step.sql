WITH graded_rows AS ${values_by_lot}
SELECT process_step, indicator, weight, grade, step_rank FROM ${lot_rankings}

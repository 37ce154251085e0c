WITH graded_rows AS ${values_by_lot}
SELECT * FROM ${lot_grades}

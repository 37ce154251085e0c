SELECT *, lot_id AS lot FROM ${step_values} WHERE x IS NOT NULL

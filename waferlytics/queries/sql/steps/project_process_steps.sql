SELECT process_step, indicator, wafer_id, lot_id, module, time_period, x, y
FROM ${step_values}
WHERE x IS NOT NULL

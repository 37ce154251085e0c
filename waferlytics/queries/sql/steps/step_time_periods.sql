SELECT DISTINCT ON (process_step, row_no)
    process_step, wafer_id, lot_id, start_time, module, time_period
FROM ${step_values}

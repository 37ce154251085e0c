SELECT wafer_id, column_title, column_type, raw_text,
    CASE WHEN column_type = 'start_time' THEN as_time END AS as_time,
    CASE WHEN column_type = 'indicator' THEN as_number END AS as_number
FROM ${step_cells}
JOIN (
    SELECT DISTINCT column_title, column_type
    FROM ${mapped_columns}
    WHERE sql_type = 'VARCHAR' AND column_type IN ('start_time', 'indicator')
) USING (column_title)

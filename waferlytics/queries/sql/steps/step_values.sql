-- One row per step, usable wafer row and indicator, whether or not the indicator has a value.
WITH wafer_cells AS MATERIALIZED ${step_cells},
mapping AS (SELECT * FROM ${mapped_columns} WHERE sql_type IS NOT NULL AND process_step <> ''),
roles AS (
    SELECT process_step, column_type, arg_min(column_title, entry_no) AS column_title
    FROM mapping
    GROUP BY ALL
), placed AS (
    SELECT process_step, row_no,
        max(as_time) FILTER (column_type = 'start_time') AS start_time,
        coalesce(max(coalesce(raw_text, 'nan')) FILTER (column_type = 'pequipment'), '0') || ':'
            || coalesce(max(coalesce(raw_text, 'nan')) FILTER (column_type = 'Chamber'), '0')
                AS module
    FROM roles JOIN wafer_cells USING (column_title)
    WHERE isfinite(response)
    GROUP BY process_step, row_no
    HAVING start_time IS NOT NULL
), edged AS (
    SELECT *, quantile_cont(epoch(start_time), [0.25, 0.5, 0.75]) OVER (PARTITION BY process_step)
        AS edges
    FROM placed
)
SELECT process_step, column_title AS indicator, row_no, wafer_id, lot_id, split_group, start_time,
    module, len(list_filter(edges, lambda edge: edge < epoch(start_time)))::INT AS time_period,
    as_number AS x, response AS y
FROM edged
JOIN (SELECT DISTINCT process_step, column_title FROM mapping WHERE column_type = 'indicator')
    USING (process_step)
JOIN wafer_cells USING (row_no, column_title)

WITH steps AS (
    SELECT process_step, first(block_id ORDER BY entry_no) AS block_id
    FROM step_columns
    WHERE process_step IS NOT NULL
    GROUP BY process_step
), wanted AS (
    SELECT *, unnest(['Chamber', 'dxcontextid', 'fdccontextid', 'pequipment']) AS column_type
    FROM steps
)
SELECT column_title, process_step, block_id, column_type,
    false AS added, sql_type IS NOT NULL AS in_table
FROM ${mapped_columns}
UNION ALL SELECT process_step || '_' || column_type, process_step, block_id, column_type, true, true
FROM wanted ANTI JOIN step_columns USING (process_step, column_type)

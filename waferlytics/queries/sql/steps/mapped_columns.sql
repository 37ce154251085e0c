-- The mapping, with the SQL type of each column that step_wafers has.
SELECT step_columns.*, described.column_type AS sql_type
FROM step_columns LEFT JOIN (DESCRIBE step_wafers) AS described ON column_title = column_name

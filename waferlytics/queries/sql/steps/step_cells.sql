-- Every cell of step_wafers as text, with what it reads as.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM step_wafers),
cells AS (
    SELECT * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (raw_text FOR column_title IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT row_no, wafer_id, lot_id, split_group, response, column_title, raw_text,
    CASE WHEN strftime(try_strptime(trim(raw_text, ' '), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
        = trim(raw_text, ' ') THEN trim(raw_text, ' ')::TIMESTAMP END AS as_time,
    CASE WHEN regexp_full_match(raw_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(raw_text AS DOUBLE)) THEN TRY_CAST(raw_text AS DOUBLE) END
            AS as_number
FROM cells JOIN numbered USING (row_no)

-- One row per tested wafer and feature; position is the feature's place among the features.
WITH features AS (
    SELECT column_name AS feature, row_number() OVER () AS position
    FROM (DESCRIBE yield_wafers)
    WHERE regexp_matches(column_name, 'avg_|std_')
)
SELECT * EXCLUDE (cell), CASE WHEN isfinite(cell) THEN cell END AS value
FROM (SELECT row_number() OVER () AS row_no, * FROM yield_wafers)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('avg_|std_')))
JOIN features USING (feature)

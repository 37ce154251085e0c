-- One row per named entry of a tick's readings; reading is null unless it is finite.
WITH entries AS (
    SELECT * EXCLUDE (readings), generate_subscripts(readings, 1) AS place,
        unnest(readings) AS entry
    FROM (SELECT row_number() OVER () AS row_no, * FROM landed_ticks)
)
SELECT *, ${clean_name} AS sensor,
    CASE WHEN isfinite(entry.reading) THEN entry.reading END AS reading
FROM (SELECT *, entry.sensor AS raw_name FROM entries WHERE entry.sensor IS NOT NULL)

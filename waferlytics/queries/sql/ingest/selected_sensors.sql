-- The sensors of both sensor sets, numbered per set and chamber.
WITH members AS (
    SELECT tool_chamber, label, group_no, generate_subscripts(sensors, 1) AS member_no,
        unnest(sensors) AS sensor, unnest(sensor_is_hsm) AS is_hsm
    FROM ${materialize_sensor_catalog}
), kept AS (
    SELECT if(label = 'OES', 'oes', 'process') AS sensor_set, tool_chamber, sensor,
        min([group_no, member_no]) AS first_place
    FROM members
    WHERE NOT is_hsm AND label <> 'OES_n' AND NOT regexp_matches(sensor, '10ms|@|setting data')
        AND (label = 'OES' OR NOT regexp_matches(sensor, 'STEP|LF2 Pulse Frequency'))
    GROUP BY ALL
)
SELECT sensor_set, tool_chamber, sensor,
    (row_number() OVER (PARTITION BY sensor_set, tool_chamber ORDER BY first_place) - 1)::INT
        AS sensor_no
FROM kept

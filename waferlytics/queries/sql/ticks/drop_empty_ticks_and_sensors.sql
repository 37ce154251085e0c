WITH live AS (
    SELECT batch_hour, tool_chamber, list(DISTINCT raw_name) AS names
    FROM ${tick_entries}
    WHERE reading IS NOT NULL
    GROUP BY ALL
), trimmed AS (
    SELECT *, list_filter(readings, lambda e: list_contains(names, e.sensor)) AS kept
    FROM landed_ticks JOIN live USING (batch_hour, tool_chamber)
    WHERE len(list_filter(readings, lambda e: e.sensor IS NOT NULL AND isfinite(e.reading))) > 0
)
SELECT jid, tool_chamber, batch_hour, tick_time, step_no, seq_no,
    list_transform(kept, lambda e: e.sensor) AS sensors,
    list_transform(kept, lambda e: CASE WHEN isfinite(e.reading) THEN e.reading END) AS readings
FROM trimmed

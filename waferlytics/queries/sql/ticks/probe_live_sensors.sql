WITH probes AS (
    SELECT batch_hour, tool_chamber, list(jid ORDER BY started, jid)[:2] AS probed_jids
    FROM (SELECT batch_hour, tool_chamber, jid,
        min(start_time) AS started FROM landed_ticks GROUP BY ALL)
    GROUP BY ALL
)
SELECT batch_hour, tool_chamber, probed_jids,
    coalesce(list_sort(
        list(DISTINCT raw_name) FILTER (reading IS NOT NULL AND list_contains(probed_jids, jid))
    ), []) AS live_sensors
FROM probes LEFT JOIN ${tick_entries} USING (batch_hour, tool_chamber)
GROUP BY ALL

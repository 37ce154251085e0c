SELECT date_trunc('hour', start_time) AS hour_start, tool_chamber, count(DISTINCT jid) AS runs,
    list_sort(list(DISTINCT jid)) AS jids, max(end_time) AS last_end
FROM process_runs JOIN ${resolve_chambers} USING (tool_chamber)
GROUP BY ALL

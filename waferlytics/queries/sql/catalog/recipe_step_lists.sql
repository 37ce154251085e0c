SELECT batch_hour, equipment_name, chamber_name, system_recipe, process_recipe,
    list(DISTINCT step_no ORDER BY step_no NULLS LAST) AS step_list
FROM ${named_ticks}
GROUP BY ALL

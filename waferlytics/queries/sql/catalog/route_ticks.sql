SELECT batch_hour, equipment_name, chamber_name, system_recipe, process_recipe, type_name,
    count(*) AS ticks, count(DISTINCT jid) AS runs
FROM ${named_ticks}
LEFT JOIN ${hourly_structures}
    USING (batch_hour, equipment_name, chamber_name, system_recipe, process_recipe)
GROUP BY ALL

-- Without the ids, whose values are arbitrary.
SELECT DISTINCT ON (jid) jid, equipment_name, chamber_name, system_recipe, process_recipe,
    cjid, pjid, carrier_id, wafer_id, wafer_type, recipe_type, recipe_status, contents AS data_type,
    start_time, end_time, batch_hour AS created_at
FROM ${named_ticks}
WHERE system_recipe IS NOT NULL AND process_recipe IS NOT NULL
ORDER BY batch_hour, equipment_name, chamber_name, system_recipe, process_recipe, cjid, pjid,
    carrier_id, wafer_id, wafer_type, recipe_type, recipe_status, contents, start_time, end_time

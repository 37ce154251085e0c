-- Without the ids, whose values are arbitrary.
SELECT equipment_name, equipment_type, chamber_name, chamber_type,
    system_recipe, process_recipe, recipe_alias
FROM ${hourly_structures}
WHERE batch_hour = (SELECT max(batch_hour) FROM landed_ticks)

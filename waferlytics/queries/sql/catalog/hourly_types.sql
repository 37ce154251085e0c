-- Each type's sensors and steps as they stand after each delivered hour.
SELECT batch_hour, equipment_type, chamber_type, structures.recipe_alias, type_name,
    list_sort(list_distinct(flatten(list(sensor_list)))) AS sensor_list,
    list_sort(list_distinct(flatten(list(step_list)))) AS step_list
FROM ${hourly_structures} AS structures
LEFT JOIN ${hourly_sensor_lists} USING (batch_hour, equipment_name, chamber_name)
JOIN ${merge_recipes} USING (system_recipe, process_recipe)
WHERE type_name IS NOT NULL
GROUP BY ALL

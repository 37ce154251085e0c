SELECT equipment_name, chamber_name, system_recipe, process_recipe, type_name, sensor_list
FROM ${merge_equipment_structure}
JOIN ${upsert_type_structure} USING (equipment_type, chamber_type, recipe_alias)

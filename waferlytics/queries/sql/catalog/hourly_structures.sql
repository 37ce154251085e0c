-- The equipment structure as it stands after each delivered hour.
WITH labels AS ${hourly_labels}, standing AS (
    SELECT DISTINCT batch_hour, equipment_name, chamber_name, system_recipe, process_recipe
    FROM (SELECT DISTINCT batch_hour FROM landed_ticks)
    JOIN ${merge_operation_log} ON created_at <= batch_hour
)
SELECT s.*, e.label AS equipment_type, c.label AS chamber_type, r.label AS recipe_alias,
    e.label || '-' || c.label || '-' || r.label AS type_name
FROM standing s
LEFT JOIN labels e ON e.batch_hour = s.batch_hour AND e.kind = 'equipment'
    AND e.name_1 = equipment_name
LEFT JOIN labels c ON c.batch_hour = s.batch_hour AND c.kind = 'chamber'
    AND c.name_1 = equipment_name AND c.name_2 = chamber_name
LEFT JOIN labels r ON r.batch_hour = s.batch_hour AND r.kind = 'recipe'
    AND r.name_1 = system_recipe AND r.name_2 = process_recipe

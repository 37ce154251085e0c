-- Without the id, whose value is arbitrary.
SELECT DISTINCT ON (equipment_type, chamber_type, recipe_alias)
    * EXCLUDE (batch_hour), batch_hour AS updated_at
FROM ${hourly_types}
ORDER BY batch_hour DESC

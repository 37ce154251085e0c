-- Without the id, whose value is arbitrary.
SELECT system_recipe, process_recipe, step_list, label AS recipe_alias
FROM ${recipe_step_lists} AS offers
LEFT JOIN (FROM ${hourly_labels} WHERE is_last AND kind = 'recipe')
    ON name_1 = system_recipe AND name_2 = process_recipe
WHERE system_recipe IS NOT NULL AND process_recipe IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY system_recipe, process_recipe
    ORDER BY offers.batch_hour, len(step_list) DESC,
        list_transform(step_list, lambda s: coalesce(s, '-inf'::DOUBLE))
)

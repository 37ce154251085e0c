-- Without the id, whose value is arbitrary.
SELECT DISTINCT equipment_name, label AS equipment_type
FROM ${named_ticks}
LEFT JOIN (FROM ${hourly_labels} WHERE is_last AND kind = 'equipment') ON name_1 = equipment_name

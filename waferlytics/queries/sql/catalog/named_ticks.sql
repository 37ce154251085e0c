SELECT *, split_part(tool_chamber, '/', 1) AS equipment_name,
    split_part(tool_chamber, '/', 2) AS chamber_name
FROM landed_ticks

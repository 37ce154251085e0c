SELECT * FROM ${level_points} WHERE x IS NOT NULL AND y IS NOT NULL

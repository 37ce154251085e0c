WITH fits AS ${parameter_fits}
SELECT item[1] AS parameter, item[2] AS factor, * EXCLUDE (item)
FROM ${level_scores}
WHERE item[2] IN ('none', 'tool_chamber', 'time_cut')

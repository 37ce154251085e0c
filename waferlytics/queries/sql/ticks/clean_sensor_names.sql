SELECT raw_name AS sensor, clean_name, entries,
    count(*) OVER (PARTITION BY clean_name) > 1 AS collides
FROM (SELECT raw_name, sensor AS clean_name, count(*) AS entries FROM ${tick_entries} GROUP BY ALL)

WITH summaries AS MATERIALIZED ${run_step_statistics}, runs AS (
    SELECT jid, system_recipe, process_recipe, carrier_id,
        (SELECT max(stat_max) FROM summaries s WHERE s.jid = logged.jid AND sensor = 'stage_temp')
            AS y
    FROM ${merge_operation_log} AS logged
), parameters AS (
    SELECT DISTINCT system_recipe, process_recipe, step_no, sensor
    FROM runs JOIN summaries USING (jid)
    WHERE sensor <> 'stage_temp'
), observations AS (
    SELECT [system_recipe, process_recipe, step_no::VARCHAR, sensor] AS item,
        carrier_id AS lot, NULL::VARCHAR AS grp, stat_avg AS x, y
    FROM runs JOIN parameters USING (system_recipe, process_recipe)
    LEFT JOIN summaries USING (jid, step_no, sensor)
), items AS (
    SELECT item, max(abs(x)) AS x_scale, max(abs(y)) AS y_scale FROM observations GROUP BY item
), fits AS ${level_fits}
SELECT item[1] AS system_recipe, item[2] AS process_recipe, item[3]::INT AS step_no,
    item[4] AS sensor, * EXCLUDE (item)
FROM ${level_scores}

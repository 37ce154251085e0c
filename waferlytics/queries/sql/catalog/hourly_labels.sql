-- The label in force for each thing in each delivered hour.
SELECT batch_hour, batch_hour = (SELECT max(batch_hour) FROM landed_ticks) AS is_last,
    kind, name_1, CASE WHEN kind <> 'equipment' THEN name_2 END AS name_2,
    first(label_text ORDER BY edit_id DESC) AS label
FROM (SELECT DISTINCT batch_hour FROM landed_ticks) JOIN catalog_labels ON set_at <= batch_hour
GROUP BY ALL

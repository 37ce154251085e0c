SELECT batch_hour, type_name, list_sort(list_distinct(flatten(list(sensor_list)))) AS sensor_list
FROM ${hourly_types} SEMI JOIN ${route_ticks} USING (batch_hour, type_name)
GROUP BY ALL

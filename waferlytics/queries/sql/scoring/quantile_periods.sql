SELECT wafer_id, rf_hours, time_cut, edges[time_cut + 1] AS lo, edges[time_cut + 2] AS hi
FROM ${wafers_in_periods}

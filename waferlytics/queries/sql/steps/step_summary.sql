SELECT process_step, count(*) FILTER (class <> '') AS significant_parameters,
    count(*) AS total_parameters, 0::BIGINT AS tagged_parameters, '' AS comments,
    0::BIGINT AS num_wafers, 0::BIGINT AS unique_wafers
FROM ${grade_parameters}
GROUP BY process_step

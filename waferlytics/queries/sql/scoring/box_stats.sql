SELECT variable, factor, factor_level, count(*) AS n, q1, median, q3,
    min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM ${boxed_values}
GROUP BY ALL

SELECT count(*) AS n,
    1 - avg((prediction - label) ** 2) / nullif(var_pop(label), 0) AS r2_log,
    1 - var_pop(e) / nullif(var_pop(yield_pct), 0) AS explained_variance,
    1 - var_pop(e) / nullif(var_pop(predicted), 0) AS explained_variance_swapped,
    avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    100 * avg((abs(e) <= 1.5 + 1e-9)::INT) AS accuracy_pct
FROM (
    SELECT *, 100.1 - exp(prediction) AS predicted, predicted - yield_pct AS e
    FROM ${lot_mate_predictions}
)

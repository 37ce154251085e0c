SELECT wafer_id, lot_id, label, prediction,
    4 * (prediction - label) ** 3 AS gradient, 12 * (prediction - label) ** 2 AS hessian,
    avg((prediction - label) ** 4) OVER () AS mean_quartic
FROM ${lot_mate_predictions}

WITH sigmas AS (
    SELECT parameter,
        max(sigma) FILTER (level = 'lot') AS sigma_lot,
        max(sigma) FILTER (level = 'within_lot') AS sigma_wlot,
        CASE WHEN bool_or(any_x_varies) THEN sigma_lot + 2 * sigma_wlot END AS spread
    FROM ${parameter_fits}
    WHERE view = 'none'
    GROUP BY parameter
)
SELECT parameter, sigma_lot, sigma_wlot,
    2 * sigma_lot / spread AS lot_ratio, 2 * sigma_wlot / spread AS wlot_ratio
FROM sigmas

SELECT wafer_id, lot_id,
    CASE WHEN isfinite(yield_pct) AND yield_pct < 100.1 THEN ln(100.1 - yield_pct) END AS log_yield,
    100.1 - exp(log_yield) AS restored_yield
FROM yield_wafers

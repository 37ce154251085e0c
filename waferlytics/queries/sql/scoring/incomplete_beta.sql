-- The regularised incomplete beta function of the columns bx, ba and bb, by its power series
-- (Abramowitz and Stegun, 26.5.4).
CASE
    WHEN bx IS NULL OR ba <= 0 OR bb <= 0 THEN NULL
    WHEN bx < 1e-13 THEN 0
    WHEN bx >= 1 THEN 1
    WHEN bx < 0.5 THEN list_sum(list_transform(range(1000), lambda i: exp(
        lgamma(ba + bb + i) - lgamma(ba + 1 + i) - lgamma(bb)
        + (ba + i) * ln(bx) + bb * ln(1 - bx))))
    WHEN ba * (1 - bx) > 200 THEN 0
    ELSE greatest(0, 1 - list_sum(list_transform(range(1000), lambda i: exp(
        lgamma(ba + bb + i) - lgamma(bb + 1 + i) - lgamma(ba)
        + (bb + i) * ln(1 - bx) + ba * ln(bx)))))
END

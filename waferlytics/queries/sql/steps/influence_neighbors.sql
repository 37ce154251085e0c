WITH RECURSIVE reductions AS (
    SELECT *, 1 - (p - q * r) ** 2 / nullif((1 - q * q) * p * p, 0) AS reduction
    FROM ${indicator_pairs}
), offers AS MATERIALIZED (
    SELECT process_step, indicator, own.step_rank AS step_rank,
        list({other: other, reduction: reduction} ORDER BY theirs.step_rank) FILTER (
            own.grade > 0 AND theirs.step_rank < own.step_rank AND n >= 5 AND all_vary
                AND reduction > 0.5
        ) AS candidates
    FROM reductions
    GROUP BY ALL
), walk AS (
    SELECT process_step, indicator, step_rank, candidates[1] AS link, []::VARCHAR[] AS followers
    FROM offers
    WHERE step_rank = 1
    UNION ALL
    SELECT process_step, indicator, step_rank, link,
        if(link IS NULL, followers, list_append(followers, indicator))
    FROM (
        SELECT offers.*, followers,
            list_filter(candidates, lambda c: NOT list_contains(followers, c.other))[1] AS link
        FROM walk JOIN offers
            ON offers.process_step = walk.process_step AND offers.step_rank = walk.step_rank + 1
    )
)
SELECT process_step, indicator, coalesce(link.other, indicator) AS nebr_infl,
    link.reduction AS nebr_infl_red
FROM walk

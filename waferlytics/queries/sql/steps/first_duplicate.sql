SELECT process_step, indicator,
    coalesce(
        arg_min(other, theirs.step_rank) FILTER (
            own.class <> '' AND theirs.class <> '' AND theirs.step_rank < own.step_rank
                AND raw_r > 0.95
        ),
        indicator
    ) AS nebr
FROM ${indicator_pairs}
GROUP BY process_step, indicator

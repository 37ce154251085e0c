SELECT score_rank, parameter, score, class, note
FROM ${ranked_parameters}
WHERE round(score, 6) > 0.5

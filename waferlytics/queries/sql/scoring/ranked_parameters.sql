SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, parameter) - 1)::INT AS score_rank, *
FROM ${score_parameters}

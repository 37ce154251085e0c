SELECT score_rank, parameter, score, note FROM ${ranked_parameters} WHERE score_rank = 10

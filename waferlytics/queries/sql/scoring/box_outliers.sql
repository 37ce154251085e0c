SELECT wafer_id, factor, factor_level, variable, value FROM ${boxed_values} WHERE NOT inside

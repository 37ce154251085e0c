SELECT parameter, view[5:] AS factor, grp AS factor_level, level, n, r, pval, slope, intercept, r2
FROM ${parameter_fits}
WHERE grp IS NOT NULL AND view LIKE 'per %'

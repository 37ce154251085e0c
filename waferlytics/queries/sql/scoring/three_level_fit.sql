SELECT parameter, level, n, r, pval, slope, intercept, r2
FROM ${parameter_fits}
WHERE view = 'none'

SELECT parameter, if(view = 'none', 'raw', view) AS view, level, n, r, pval, slope, intercept, r2
FROM ${parameter_fits}
WHERE grp IS NULL AND view NOT LIKE 'per %'

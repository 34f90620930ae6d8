SELECT * FROM ${label_correlations}

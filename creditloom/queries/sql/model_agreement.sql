WITH scored AS (
    SELECT forest.predicted AS forest_label, logistic.predicted AS logistic_label,
        forest.probability AS by_forest, logistic.probability AS by_logistic
    FROM ${forest_probabilities} AS forest JOIN ${logistic_probabilities} AS logistic USING (row_id)
)
SELECT forest_label, logistic_label, count(by_forest) AS row_count,
    count(by_forest) / nullif(sum(count(by_forest)) OVER (), 0) AS share,
    avg(by_forest) AS mean_forest_probability, avg(by_logistic) AS mean_logistic_probability
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pairs(forest_label, logistic_label)
LEFT JOIN scored USING (forest_label, logistic_label)
GROUP BY forest_label, logistic_label

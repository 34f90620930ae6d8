WITH terms AS (
    SELECT fold_id, unnest(weights, max_depth := 2) FROM saved_folds
), products AS (
    SELECT row_id, fold_id, sum(weight * value) AS product
    FROM ${usable_cells} JOIN terms USING (feature)
    GROUP BY ALL
)
SELECT row_id, avg(intercept + product) AS margin,
    avg(1 / (1 + exp(logistic_a * (intercept + product) + logistic_b))) AS probability,
    (margin > 0)::INT AS predicted
FROM products JOIN saved_folds USING (fold_id)
GROUP BY row_id

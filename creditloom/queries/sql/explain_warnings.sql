WITH RECURSIVE cells AS MATERIALIZED (
    SELECT row_id, feature, value, probability
    FROM ${usable_cells} JOIN ${forest_probabilities} USING (row_id)
    WHERE predicted = 1
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, fold_id, generate_subscripts(nodes, 1) - 1 AS node,
        unnest(nodes, max_depth := 2)
    FROM saved_trees
), neutral_paths AS (
    SELECT row_id, feature AS neutral, tree_id, 0 AS node FROM cells, saved_trees
    UNION ALL
    SELECT row_id, neutral, tree_id, IF(IF(feature = neutral, 0, value) <= threshold, low, high)
    FROM neutral_paths JOIN tree_nodes USING (tree_id, node) JOIN cells USING (row_id, feature)
), fold_scores AS (
    SELECT row_id, neutral, fold_id, avg(leaf_score) AS score
    FROM neutral_paths JOIN tree_nodes USING (tree_id, node)
    WHERE feature IS NULL
    GROUP BY ALL
), reasons AS (
    SELECT row_id, neutral AS feature,
        avg(1 / (1 + exp(forest_a * score + forest_b))) AS neutral_probability
    FROM fold_scores JOIN saved_folds USING (fold_id)
    GROUP BY ALL
)
SELECT row_id, upload_id, feature, value AS feature_value, probability, neutral_probability,
    (row_number() OVER (
        PARTITION BY row_id ORDER BY round(probability - neutral_probability, 9) DESC, feature
    ))::INT AS reason_rank
FROM cells JOIN reasons USING (row_id, feature) JOIN scoring_uploads USING (row_id)

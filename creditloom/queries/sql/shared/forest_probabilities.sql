WITH RECURSIVE cells AS MATERIALIZED ${usable_cells}, tree_nodes AS MATERIALIZED (
    SELECT tree_id, fold_id, generate_subscripts(nodes, 1) - 1 AS node,
        unnest(nodes, max_depth := 2)
    FROM saved_trees
), paths AS (
    SELECT row_id, tree_id, 0 AS node FROM (SELECT DISTINCT row_id FROM cells), saved_trees
    UNION ALL
    SELECT row_id, tree_id, CASE WHEN value <= threshold THEN low ELSE high END
    FROM paths JOIN tree_nodes USING (tree_id, node) JOIN cells USING (row_id, feature)
), fold_scores AS (
    SELECT row_id, fold_id, avg(leaf_score) AS score
    FROM paths JOIN tree_nodes USING (tree_id, node)
    WHERE feature IS NULL
    GROUP BY ALL
)
SELECT row_id, avg(1 / (1 + exp(forest_a * score + forest_b))) AS probability,
    (probability > 0.5)::INT AS predicted
FROM fold_scores JOIN saved_folds USING (fold_id)
GROUP BY row_id

-- The AUC from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT score_name, column_name, category, target,
        rank() OVER (PARTITION BY score_name, column_name, category ORDER BY score)
        + (count(*) OVER (PARTITION BY score_name, column_name, category, score) - 1) / 2
        AS mid_rank
    FROM ${risk_scores} JOIN ${application_categories} USING (sk_id_curr)
    WHERE is_train
)
SELECT score_name, column_name, category,
    count(*) FILTER (target = 1) AS defaults, count(*) FILTER (target = 0) AS repaid,
    (avg(mid_rank) FILTER (target = 1) - (defaults + 1) / 2) / nullif(repaid, 0) AS auc
FROM ranked
GROUP BY score_name, column_name, category

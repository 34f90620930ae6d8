-- The AUC from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT score_name, target,
        rank() OVER (PARTITION BY score_name ORDER BY score)
        + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM ${risk_scores}
)
SELECT score_name,
    count(*) FILTER (target = 1) AS defaults, count(*) FILTER (target = 0) AS repaid,
    (avg(mid_rank) FILTER (target = 1) - (defaults + 1) / 2) / nullif(repaid, 0) AS auc
FROM ${score_names} LEFT JOIN ranked USING (score_name)
GROUP BY score_name

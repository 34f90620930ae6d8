WITH cells AS (
    SELECT score_name, actual, predicted,
        count(*) FILTER (target = actual AND (score > 0.5)::INT = predicted) AS applicants
    FROM ${score_names} LEFT JOIN ${risk_scores} USING (score_name),
        (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS classes(actual, predicted)
    GROUP BY score_name, actual, predicted
)
SELECT *,
    applicants / nullif(sum(applicants) OVER (PARTITION BY score_name, actual), 0) AS recall_share,
    applicants / nullif(sum(applicants) OVER (PARTITION BY score_name, predicted), 0)
        AS precision_share
FROM cells

SELECT score_name, count(score) AS applicants,
    count(*) FILTER ((score > 0.5)::INT <> target) AS wrong,
    100 * wrong / nullif(applicants, 0) AS error_percent
FROM ${score_names} LEFT JOIN ${risk_scores} USING (score_name)
GROUP BY score_name

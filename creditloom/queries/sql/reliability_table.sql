SELECT score_name, bin::INT AS bin, count(score) AS applicants,
    count(*) FILTER (target = 1) AS defaults, avg(score) AS mean_score, avg(target) AS default_rate
FROM (SELECT * FROM ${score_names}, generate_series(1, 10) AS bins(bin))
LEFT JOIN (SELECT *, least(greatest(floor(10 * score) + 1, 1), 10) AS bin FROM ${risk_scores})
    USING (score_name, bin)
GROUP BY ALL

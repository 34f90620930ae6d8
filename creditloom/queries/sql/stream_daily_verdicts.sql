SELECT uploaded_at::DATE AS upload_day, count(probability) AS scored,
    count(*) - count(probability) AS unusable, count(*) FILTER (predicted = 1) AS warnings,
    avg(probability) AS mean_probability
FROM scoring_uploads LEFT JOIN ${forest_probabilities} USING (row_id)
GROUP BY ALL

SELECT feature, source_table, count(value) AS value_count,
    CASE WHEN min(value) < max(value) AND count(DISTINCT target) FILTER (value IS NOT NULL) > 1
        THEN corr(value, target) END AS correlation
FROM ${engineered_features} JOIN application_train USING (sk_id_curr)
GROUP BY feature, source_table

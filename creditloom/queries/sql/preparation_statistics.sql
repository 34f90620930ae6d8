WITH cells AS MATERIALIZED (
    SELECT column_name AS feature, value FROM ${application_numbers} WHERE is_train
    UNION ALL
    SELECT feature, value FROM ${engineered_features}
), medians AS (
    SELECT feature, coalesce(median(value), 0) AS median_value FROM cells GROUP BY feature
)
SELECT feature, count(*) - count(value) AS missing_count, median_value,
    avg(coalesce(value, median_value)) AS mean_value,
    CASE WHEN min(value) < max(value) THEN stddev_pop(coalesce(value, median_value)) ELSE 1 END
        AS scale
FROM cells JOIN medians USING (feature)
GROUP BY feature, median_value

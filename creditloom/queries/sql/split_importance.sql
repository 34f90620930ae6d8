SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS importance_rank,
    importance_rank <= 20 AS in_top_20
FROM (
    SELECT feature, coalesce(importance, 0) AS importance
    FROM saved_features LEFT JOIN ${split_counts} USING (feature)
)

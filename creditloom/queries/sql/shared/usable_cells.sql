SELECT row_id, feature, value
FROM ${upload_cells} JOIN saved_features USING (feature)
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY row_id)

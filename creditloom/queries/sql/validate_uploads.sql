WITH cells AS (
    SELECT * FROM ${upload_cells} JOIN saved_features USING (feature)
), per_row AS (
    SELECT upload_id, count(*) - count(value) AS gaps FROM cells GROUP BY upload_id, row_id
), absent AS (
    SELECT upload_id, string_agg(feature, ',' ORDER BY list_order, feature) AS features
    FROM (SELECT upload_id, feature, list_order FROM cells GROUP BY ALL HAVING count(value) = 0)
    GROUP BY upload_id
)
SELECT upload_id, count(*) AS row_count, count(*) FILTER (gaps = 0) AS usable_rows,
    sum(gaps)::BIGINT AS missing_cells, coalesce(features, '') AS absent_features,
    CASE usable_rows WHEN row_count THEN 'complete' WHEN 0 THEN 'unusable' ELSE 'has_gaps' END
        AS status
FROM per_row LEFT JOIN absent USING (upload_id)
GROUP BY upload_id, features

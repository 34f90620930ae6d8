-- Every engineered feature of every training applicant in long form, under its uncleaned name.
WITH rollups AS MATERIALIZED (
    SELECT table_name, sk_id_curr, prefix || column_name AS feature, avg(value) AS value
    FROM ${history_numbers} GROUP BY ALL
    UNION ALL
    SELECT table_name, sk_id_curr, prefix || column_name || '_' || category, share
    FROM ${history_shares} JOIN ${history_prefixes} USING (table_name)
    UNION ALL
    SELECT 'bureau', sk_id_curr, feature, value
    FROM (SELECT sk_id_curr, COLUMNS('loan|ratio')::DOUBLE FROM ${bureau_totals})
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
    UNION ALL
    SELECT 'previous_application', sk_id_curr, 'prev_app_count', count(*)
    FROM previous_application GROUP BY sk_id_curr
), wanted AS (
    SELECT sk_id_curr, table_name, feature
    FROM application_train, (SELECT DISTINCT table_name, feature FROM rollups)
)
SELECT table_name AS source_table, sk_id_curr, feature, coalesce(value, 0) AS value
FROM wanted LEFT JOIN rollups USING (sk_id_curr, table_name, feature)
UNION ALL
SELECT 'application_train', sk_id_curr, feature, value
FROM (
    SELECT sk_id_curr, COLUMNS('anom|flag|percent|term')::DOUBLE
    FROM ${cleaned_applications} WHERE source = 'train'
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))

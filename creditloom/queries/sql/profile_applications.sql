WITH cells AS (
    SELECT column_name, data_type = 'VARCHAR' AS is_string, text, number
    FROM ${source_cells}
    WHERE table_name = 'application_train' AND column_name <> 'sk_id_curr'
    UNION ALL
    SELECT 'days_employed_anom', false, '', (days_employed IS NOT DISTINCT FROM 365243)::INT
    FROM application_train
)
SELECT column_name, CASE WHEN is_string THEN 'categorical' ELSE 'numeric' END AS kind,
    count(*) - count(text) AS missing_count, 100 * missing_count / count(*) AS missing_percent,
    CASE WHEN is_string THEN count(DISTINCT text) END AS distinct_values,
    avg(number) AS mean_value, stddev_samp(number) AS stddev,
    min(number) AS min_value, max(number) AS max_value, max(correlation) AS target_corr
FROM cells LEFT JOIN ${label_correlations} USING (column_name)
GROUP BY column_name, is_string

WITH sizes AS (
    SELECT table_name, sk_id_curr, count(*) AS own_rows
    FROM ${source_cells} WHERE column_name = 'sk_id_curr' GROUP BY ALL
)
SELECT table_name, own_rows IS NOT NULL AS has_history, count(*) AS applicants,
    coalesce(sum(own_rows), 0)::BIGINT AS history_rows, count(*) FILTER (target = 1) AS defaults,
    100 * avg(target) AS default_percent
FROM (SELECT table_name, sk_id_curr, target FROM application_train, ${history_prefixes})
LEFT JOIN sizes USING (table_name, sk_id_curr)
GROUP BY ALL

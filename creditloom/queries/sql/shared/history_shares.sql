SELECT table_name, column_name, sk_id_curr, text AS category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name, sk_id_curr) AS share
FROM ${source_cells} JOIN ${history_prefixes} USING (table_name)
WHERE data_type = 'VARCHAR'
GROUP BY table_name, column_name, sk_id_curr, text
QUALIFY text IS NOT NULL

SELECT table_name, prefix, sk_id_curr, column_name, number AS value
FROM ${source_cells} JOIN ${history_prefixes} USING (table_name)
WHERE data_type <> 'VARCHAR' AND column_name NOT IN ('sk_id_curr', 'sk_id_prev', 'sk_id_bureau')

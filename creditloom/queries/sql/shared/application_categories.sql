SELECT table_name = 'application_train' AS is_train, sk_id_curr, column_name,
    coalesce(text, 'MISSING') AS category
FROM ${source_cells}
WHERE table_name IN ('application_train', 'application_test') AND data_type = 'VARCHAR'

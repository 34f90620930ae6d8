-- Numeric cells of both application tables, with the employment sentinel as a gap.
SELECT table_name = 'application_train' AS is_train, sk_id_curr, column_name,
    CASE WHEN column_name <> 'days_employed' OR number <> 365243 THEN number END AS value
FROM ${source_cells}
WHERE table_name IN ('application_train', 'application_test')
    AND data_type <> 'VARCHAR' AND column_name NOT IN ('sk_id_curr', 'target')

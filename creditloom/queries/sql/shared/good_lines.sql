SELECT file_id, line_no,
    max(whole) FILTER (column_name = 'sk_id_curr') AS sk_id_curr,
    max(try_cast(whole AS INT)) FILTER (column_name = 'target') AS target,
    max(text) FILTER (column_name = 'name_contract_type') AS name_contract_type,
    max(text) FILTER (column_name = 'name_income_type') AS name_income_type,
    max(text) FILTER (column_name = 'name_education_type') AS name_education_type,
    max(text) FILTER (column_name = 'occupation_type') AS occupation_type,
    max(text) FILTER (column_name = 'organization_type') AS organization_type,
    max(whole) FILTER (column_name = 'days_birth') AS days_birth,
    max(whole) FILTER (column_name = 'days_employed') AS days_employed,
    max(number) FILTER (column_name = 'amt_income_total') AS amt_income_total,
    max(number) FILTER (column_name = 'amt_credit') AS amt_credit,
    max(number) FILTER (column_name = 'amt_annuity') AS amt_annuity,
    exported_at
FROM ${delivered_cells}
WHERE first_of_name
GROUP BY file_id, line_no, exported_at
HAVING sk_id_curr IS NOT NULL AND NOT bool_or(text IS NOT NULL AND CASE
    WHEN column_name = 'target' THEN try_cast(whole AS INT) IS NULL
    WHEN column_name IN ('sk_id_curr', 'days_birth', 'days_employed') THEN whole IS NULL
    WHEN column_name IN ('amt_income_total', 'amt_credit', 'amt_annuity') THEN number IS NULL
    ELSE false END)

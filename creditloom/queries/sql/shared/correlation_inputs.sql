-- The training applications' numbers, label and sentinel flag in long form.
SELECT sk_id_curr, column_name, value FROM ${application_numbers} WHERE is_train
UNION ALL
SELECT sk_id_curr, 'target', target FROM application_train
UNION ALL
SELECT sk_id_curr, 'days_employed_anom', (days_employed IS NOT DISTINCT FROM 365243)::INT
FROM application_train

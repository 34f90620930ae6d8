SELECT sk_id_curr, column_name, value IS NULL AS was_missing, filled AS filled_value
FROM ${filled_numbers}
WHERE NOT is_train

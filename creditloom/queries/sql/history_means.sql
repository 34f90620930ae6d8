SELECT sk_id_curr, prefix || column_name AS feature,
    count(value) AS value_count, avg(value) AS mean_value
FROM ${history_numbers}
GROUP BY ALL

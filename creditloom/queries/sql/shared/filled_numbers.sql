SELECT *,
    coalesce(value, median(value) FILTER (is_train) OVER (PARTITION BY column_name), 0) AS filled
FROM ${application_numbers}

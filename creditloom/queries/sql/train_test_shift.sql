SELECT column_name,
    100 * avg((value IS NULL)::INT) FILTER (is_train) AS train_missing_percent,
    100 * avg((value IS NULL)::INT) FILTER (NOT is_train) AS test_missing_percent,
    avg(value) FILTER (is_train) AS train_mean,
    avg(value) FILTER (NOT is_train) AS test_mean,
    stddev_samp(value) FILTER (is_train) AS train_stddev,
    (test_mean - train_mean) / nullif(train_stddev, 0) AS mean_shift
FROM ${application_numbers}
GROUP BY column_name

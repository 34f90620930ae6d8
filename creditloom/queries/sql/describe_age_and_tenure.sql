SELECT series,
    count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS stddev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM (
    SELECT days_birth::DOUBLE AS days_birth, days_employed::DOUBLE AS days_employed,
        days_birth / -365 AS age_years, days_employed / -365 AS years_employed
    FROM application_train
) UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(*)))
GROUP BY series

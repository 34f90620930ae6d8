SELECT days_employed IS NOT DISTINCT FROM 365243 AS days_employed_anom,
    count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
    100 * avg(target) AS default_percent
FROM application_train
GROUP BY ALL

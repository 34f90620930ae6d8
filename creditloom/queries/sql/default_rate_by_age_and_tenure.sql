SELECT series,
    CASE WHEN offset_days IS NULL THEN 'missing'
        WHEN series = 'employment' AND offset_days = 365243 THEN 'sentinel'
        ELSE floor(offset_days / -365)::BIGINT::VARCHAR END AS band,
    count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
    100 * avg(target) AS default_percent
FROM (SELECT target, days_birth AS age, days_employed AS employment FROM application_train)
UNPIVOT INCLUDE NULLS (offset_days FOR series IN (age, employment))
GROUP BY ALL

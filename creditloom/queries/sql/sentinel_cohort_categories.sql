SELECT column_name, category,
    count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
    100 * avg(target) AS default_percent
FROM ${application_categories} JOIN application_train USING (sk_id_curr)
WHERE is_train AND days_employed = 365243
GROUP BY ALL

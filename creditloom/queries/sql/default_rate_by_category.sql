SELECT column_name, category,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT
        AS count_rank,
    count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
    100 * avg(target) AS default_percent
FROM ${application_categories} JOIN application_train USING (sk_id_curr)
WHERE is_train
GROUP BY column_name, category

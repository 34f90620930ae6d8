-- The AUC from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT column_name, target,
        rank() OVER (PARTITION BY column_name ORDER BY score)
        + (count(*) OVER (PARTITION BY column_name, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, value AS score FROM ${application_numbers})
    JOIN application_train USING (sk_id_curr)
    WHERE is_train AND score IS NOT NULL
)
SELECT column_name,
    count(*) FILTER (target = 1) AS defaults, count(*) FILTER (target = 0) AS repaid,
    (avg(mid_rank) FILTER (target = 1) - (defaults + 1) / 2) / nullif(repaid, 0) AS auc
FROM (SELECT DISTINCT column_name FROM ${application_numbers}) LEFT JOIN ranked USING (column_name)
GROUP BY column_name

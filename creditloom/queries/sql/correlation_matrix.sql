WITH cells AS MATERIALIZED ${correlation_inputs}, pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
        CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells AS a JOIN cells AS b USING (sk_id_curr)
    WHERE a.column_name < b.column_name
)
SELECT column_a, column_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b

WITH cells AS MATERIALIZED ${filled_numbers}, fitted AS (
    SELECT column_name, avg(filled) AS centre,
        CASE WHEN min(filled) < max(filled) THEN stddev_pop(filled) ELSE 1 END AS deviation
    FROM cells WHERE is_train GROUP BY column_name
)
SELECT sk_id_curr, column_name, (filled - centre) / deviation AS scaled_value
FROM cells JOIN fitted USING (column_name)
WHERE NOT is_train

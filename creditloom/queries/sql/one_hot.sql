WITH cells AS MATERIALIZED ${application_categories}, known AS (
    SELECT column_name, category,
        (row_number() OVER (PARTITION BY column_name ORDER BY category))::INT AS category_no
    FROM cells WHERE is_train GROUP BY column_name, category
)
SELECT sk_id_curr, column_name, known.category, category_no,
    (cells.category = known.category)::INT AS indicator
FROM cells JOIN known USING (column_name)
WHERE NOT is_train

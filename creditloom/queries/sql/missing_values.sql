WITH gaps AS (
    SELECT table_name, column_name, count(*) AS cells, count(*) - count(text) AS missing_count
    FROM ${source_cells} GROUP BY ALL
)
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name))::INT
        AS missing_rank,
    missing_count, round_even(1000 * missing_count / cells, 0) / 10 AS missing_percent
FROM gaps
WHERE missing_count > 0
QUALIFY missing_rank <= 50

WITH per_column AS (
    SELECT table_name, column_name, data_type, count(*) AS cells, count(text) AS present
    FROM ${source_cells} GROUP BY ALL
)
SELECT table_name, max(cells) AS row_count, count(*)::INT AS column_count,
    sum(cells)::BIGINT AS cell_count,
    (count(*) FILTER (data_type IN ('INTEGER', 'BIGINT')))::INT AS integer_columns,
    (count(*) FILTER (data_type = 'DOUBLE'))::INT AS float_columns,
    (count(*) FILTER (data_type = 'VARCHAR'))::INT AS string_columns,
    (count(*) FILTER (present < cells))::INT AS columns_with_missing
FROM per_column
GROUP BY table_name

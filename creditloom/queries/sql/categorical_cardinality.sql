SELECT table_name, column_name, count(DISTINCT text) AS distinct_values
FROM ${source_cells}
WHERE data_type = 'VARCHAR'
GROUP BY ALL

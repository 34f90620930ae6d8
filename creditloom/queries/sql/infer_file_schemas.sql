SELECT file_id, column_no, column_name,
    CASE WHEN count(whole) = count(*) THEN 'bigint'
        WHEN count(number) = count(text) THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) AS row_count, count(*) - count(text) AS missing_count
FROM ${delivered_cells}
GROUP BY file_id, column_no, column_name

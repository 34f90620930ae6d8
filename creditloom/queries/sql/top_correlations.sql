SELECT side,
    (row_number() OVER (PARTITION BY side ORDER BY sign * round(correlation, 9), column_name))::INT
        AS place,
    column_name, correlation
FROM ${label_correlations}, (VALUES ('highest', -1), ('lowest', 1)) AS sides(side, sign)
WHERE correlation IS NOT NULL
QUALIFY place <= 15

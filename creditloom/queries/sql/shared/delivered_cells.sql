WITH cells AS (
    SELECT file_id, exported_at, line_no, header, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS column_name, unnest(fields) AS text
    FROM ${delivered_lines}
)
SELECT * EXCLUDE (header), list_position(header, column_name) = column_no AS first_of_name,
    CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END AS whole,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM cells

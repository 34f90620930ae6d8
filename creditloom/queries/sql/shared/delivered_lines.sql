-- The well-formed data lines of the delivered files, with missing tokens as null fields.
WITH split AS (
    SELECT file_id, exported_at, regexp_split_to_array(content, '\r?\n') AS lines
    FROM application_files
), numbered AS (
    SELECT file_id, exported_at, generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS line
    FROM split
), parsed AS (
    SELECT file_id, exported_at, line_no, [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS texts
    FROM numbered
    WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT file_id, data.exported_at, data.line_no, head.texts AS header, [
    CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN f END
    FOR f IN data.texts
] AS fields
FROM parsed AS data JOIN parsed AS head USING (file_id)
WHERE head.line_no = 1 AND data.line_no > 1 AND len(data.texts) <= len(head.texts)

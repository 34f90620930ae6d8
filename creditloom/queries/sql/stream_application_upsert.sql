SELECT sk_id_curr, * EXCLUDE (sk_id_curr, exported_at)
FROM ${good_lines}
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY exported_at DESC, file_id DESC, line_no DESC
) = 1

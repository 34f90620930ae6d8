-- One row per cell of the source tables. text and number are null where the value is missing.
WITH cells AS (
    SELECT 'application_train' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM application_train
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
    UNION ALL
    SELECT 'application_test' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM application_test
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
    UNION ALL
    SELECT 'bureau' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM bureau
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
    UNION ALL
    SELECT 'previous_application' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM previous_application
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
    UNION ALL
    SELECT 'pos_cash_balance' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM pos_cash_balance
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
    UNION ALL
    SELECT 'installments_payments' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM installments_payments
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, * FROM (
        SELECT sk_id_curr AS applicant, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM credit_card_balance
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (applicant))))
), typed AS (
    SELECT table_name, applicant AS sk_id_curr, column_name, cell.type AS data_type,
        CASE WHEN cell.type <> 'DOUBLE' OR cell.text NOT IN ('nan', '-nan') THEN cell.text END
            AS text
    FROM cells
)
SELECT *, CASE WHEN data_type <> 'VARCHAR' THEN try_cast(text AS DOUBLE) END AS number
FROM typed

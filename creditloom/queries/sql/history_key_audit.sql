WITH given(table_name, sk_id_curr, loan, cells) AS (
    SELECT 'bureau', sk_id_curr, sk_id_bureau, to_json(t)
    FROM bureau AS t
    UNION ALL
    SELECT 'previous_application', sk_id_curr, sk_id_prev, to_json(t)
    FROM previous_application AS t
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, sk_id_prev, to_json(t)
    FROM pos_cash_balance AS t
    UNION ALL
    SELECT 'installments_payments', sk_id_curr, sk_id_prev, to_json(t)
    FROM installments_payments AS t
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, sk_id_prev, to_json(t)
    FROM credit_card_balance AS t
), history AS (
    SELECT *, regexp_replace(cells, '":-?NaN', '":null', 'g') AS whole_row FROM given
), per_applicant AS (
    SELECT table_name, count(*) AS own_rows, sk_id_curr NOT IN (
        SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test
    ) AS unmatched
    FROM history GROUP BY table_name, sk_id_curr
)
SELECT * FROM (
    SELECT table_name, count(*) AS row_count, count(DISTINCT sk_id_curr) AS applicants,
        count(DISTINCT loan) AS loans, count(*) - count(DISTINCT whole_row) AS repeated_rows
    FROM history GROUP BY table_name
) JOIN (
    SELECT table_name, coalesce(sum(own_rows) FILTER (unmatched), 0)::BIGINT AS unmatched_rows,
        count(*) FILTER (unmatched) AS unmatched_applicants, max(own_rows) AS max_applicant_rows
    FROM per_applicant GROUP BY table_name
) USING (table_name)

SELECT * FROM (VALUES
    ('bureau', 'bureau_'),
    ('previous_application', 'prev_'),
    ('pos_cash_balance', 'pos_'),
    ('installments_payments', 'insta_'),
    ('credit_card_balance', 'credit_')
) AS prefixes(table_name, prefix)

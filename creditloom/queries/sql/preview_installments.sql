SELECT (row_number() OVER (
    ORDER BY sk_id_curr, sk_id_prev, num_instalment_number, num_instalment_version,
        days_instalment, days_entry_payment, amt_instalment, amt_payment
))::INT AS row_no, *
FROM (
    SELECT * REPLACE (
        if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
        if(isnan(amt_payment), NULL, amt_payment) AS amt_payment
    )
    FROM installments_payments
)
QUALIFY row_no <= 5

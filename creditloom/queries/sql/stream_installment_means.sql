SELECT sk_id_curr, count(*) AS payment_rows,
    coalesce(avg(if(isnan(COLUMNS('^(?:num|days|amt).*')), NULL,
            COLUMNS('^(?:num|days|amt).*'))), 0) AS "insta_\0"
FROM installments_payments
GROUP BY sk_id_curr

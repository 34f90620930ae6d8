WITH bureau_means AS (
    SELECT sk_id_curr,
        avg(if(isnan(COLUMNS('^(?:days|amt).*')), NULL,
            COLUMNS('^(?:days|amt).*'))) AS "bureau_\0",
        avg((credit_active IS NOT DISTINCT FROM 'running')::INT)
            AS bureau_credit_active_running
    FROM bureau GROUP BY sk_id_curr
), debts AS (
    SELECT * EXCLUDE (total_credit, total_debt, total_overdue) FROM ${bureau_totals}
), previous AS (
    SELECT sk_id_curr, count(*) AS prev_app_count,
        avg(if(isnan(COLUMNS('^(?:amt|days|cnt).*')), NULL,
            COLUMNS('^(?:amt|days|cnt).*'))) AS "prev_\0",
        avg((name_contract_status IS NOT DISTINCT FROM 'declined')::INT)
            AS prev_name_contract_status_declined
    FROM previous_application GROUP BY sk_id_curr
), pos AS (
    SELECT sk_id_curr,
        avg(if(isnan(COLUMNS('^(?:months|cnt|sk_dpd).*')), NULL,
            COLUMNS('^(?:months|cnt|sk_dpd).*'))) AS "pos_\0",
        avg((name_contract_status IS NOT DISTINCT FROM 'in arrears')::INT)
            AS pos_name_contract_status_inarrears
    FROM pos_cash_balance GROUP BY sk_id_curr
), payments AS (
    SELECT sk_id_curr,
        avg(if(isnan(COLUMNS('^(?:num|days|amt).*')), NULL,
            COLUMNS('^(?:num|days|amt).*'))) AS "insta_\0"
    FROM installments_payments GROUP BY sk_id_curr
), cards AS (
    SELECT sk_id_curr,
        avg(if(isnan(COLUMNS('^(?:months|amt|cnt|sk_dpd).*')), NULL,
            COLUMNS('^(?:months|amt|cnt|sk_dpd).*'))) AS "credit_\0",
        avg((name_contract_status IS NOT DISTINCT FROM 'in arrears')::INT)
            AS credit_name_contract_status_inarrears
    FROM credit_card_balance GROUP BY sk_id_curr
), history AS (
    SELECT coalesce(COLUMNS(*), 0)
    FROM (
        SELECT * FROM (SELECT sk_id_curr FROM application_train)
        LEFT JOIN bureau_means USING (sk_id_curr) LEFT JOIN debts USING (sk_id_curr)
        LEFT JOIN previous USING (sk_id_curr) LEFT JOIN pos USING (sk_id_curr)
        LEFT JOIN payments USING (sk_id_curr) LEFT JOIN cards USING (sk_id_curr)
    )
)
SELECT * EXCLUDE (source, age_years, years_employed)
FROM (SELECT sk_id_curr, target FROM application_train)
JOIN ${cleaned_applications} USING (sk_id_curr) JOIN history USING (sk_id_curr)
WHERE source = 'train'

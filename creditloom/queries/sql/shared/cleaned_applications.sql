WITH given AS (
    SELECT 'train' AS source, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM application_test
), present AS (
    SELECT source, sk_id_curr, days_birth,
        nullif(days_employed, 365243) AS employed,
        days_employed IS NOT DISTINCT FROM 365243 AS days_employed_anom,
        if(isnan(amt_income_total), NULL, amt_income_total) AS income,
        if(isnan(amt_credit), NULL, amt_credit) AS credit,
        if(isnan(amt_annuity), NULL, amt_annuity) AS annuity
    FROM given
)
SELECT source, sk_id_curr, employed AS days_employed, days_employed_anom,
    coalesce(income > credit, false) AS income_gt_credit_flag,
    credit / nullif(income, 0) AS credit_income_percent,
    annuity / nullif(income, 0) AS annuity_income_percent,
    credit / nullif(annuity, 0) AS credit_term,
    employed / nullif(days_birth, 0) AS days_employed_percent,
    days_birth / -365 AS age_years,
    employed / -365 AS years_employed
FROM present

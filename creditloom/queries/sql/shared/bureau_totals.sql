SELECT sk_id_curr, count(*) AS bureau_loan_count, count(DISTINCT credit_type) AS bureau_loan_types,
    coalesce(sum(if(isnan(amt_credit_sum), NULL, amt_credit_sum)), 0) AS total_credit,
    coalesce(sum(if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt)), 0) AS total_debt,
    coalesce(sum(if(isnan(amt_credit_sum_overdue), NULL, amt_credit_sum_overdue)), 0)
        AS total_overdue,
    coalesce(total_debt / nullif(total_credit, 0), 0)::FLOAT AS debt_credit_ratio,
    coalesce(total_overdue / nullif(total_debt, 0), 0)::FLOAT AS overdue_debt_ratio
FROM bureau
GROUP BY sk_id_curr

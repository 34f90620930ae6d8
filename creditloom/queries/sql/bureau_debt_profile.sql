SELECT sk_id_curr, coalesce(COLUMNS(totals.* EXCLUDE (sk_id_curr)), 0)
FROM (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
LEFT JOIN ${bureau_totals} AS totals USING (sk_id_curr)

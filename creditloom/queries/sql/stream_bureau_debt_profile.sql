SELECT * EXCLUDE (total_credit, total_debt, total_overdue) FROM ${bureau_totals}

SELECT sk_id_curr, category AS name_contract_status, row_count, share
FROM ${history_shares}
WHERE table_name = 'pos_cash_balance' AND column_name = 'name_contract_status'

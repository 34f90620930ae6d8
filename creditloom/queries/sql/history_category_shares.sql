SELECT * FROM ${history_shares}

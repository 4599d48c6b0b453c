SELECT DISTINCT * FROM claims_transactions

SELECT ID AS transaction_id, PROCEDURECODE AS procedure_code FROM claims_transactions
WHERE TYPE = 'CHARGE' AND PROCEDURECODE <> ''

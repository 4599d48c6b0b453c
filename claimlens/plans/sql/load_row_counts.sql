SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'payers', count(*) FROM payers
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'claims_transactions', count(*) FROM claims_transactions

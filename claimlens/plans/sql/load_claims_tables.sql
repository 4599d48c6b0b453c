SELECT 'patients' AS table_name, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'patients') AS column_count, count(*) AS row_count FROM patients
UNION ALL SELECT 'payers', (SELECT count(*) FROM information_schema.columns WHERE table_name = 'payers'), count(*) FROM payers
UNION ALL SELECT 'encounters', (SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounters'), count(*) FROM encounters
UNION ALL SELECT 'conditions', (SELECT count(*) FROM information_schema.columns WHERE table_name = 'conditions'), count(*) FROM conditions
UNION ALL SELECT 'claims_transactions', (SELECT count(*) FROM information_schema.columns WHERE table_name = 'claims_transactions'), count(*) FROM claims_transactions

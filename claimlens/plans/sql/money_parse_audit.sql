WITH cols AS (
    SELECT 'patients' AS table_name, 'HEALTHCARE_EXPENSES' AS column_name, HEALTHCARE_EXPENSES AS v FROM patients
    UNION ALL SELECT 'patients', 'HEALTHCARE_COVERAGE', HEALTHCARE_COVERAGE FROM patients
    UNION ALL SELECT 'encounters', 'BASE_ENCOUNTER_COST', BASE_ENCOUNTER_COST FROM encounters
    UNION ALL SELECT 'encounters', 'TOTAL_CLAIM_COST', TOTAL_CLAIM_COST FROM encounters
    UNION ALL SELECT 'encounters', 'PAYER_COVERAGE', PAYER_COVERAGE FROM encounters
    UNION ALL SELECT 'claims_transactions', 'AMOUNT', AMOUNT FROM claims_transactions
    UNION ALL SELECT 'claims_transactions', 'PAYMENTS', PAYMENTS FROM claims_transactions
    UNION ALL SELECT 'claims_transactions', 'ADJUSTMENTS', ADJUSTMENTS FROM claims_transactions
    UNION ALL SELECT 'claims_transactions', 'TRANSFERS', TRANSFERS FROM claims_transactions
    UNION ALL SELECT 'claims_transactions', 'OUTSTANDING', OUTSTANDING FROM claims_transactions
),
t AS (SELECT table_name, column_name, regexp_replace(v, '^\s+|\s+$', '', 'g') AS s, v FROM cols),
a AS (
    SELECT table_name, column_name, count(*) AS rows,
           count(*) FILTER (WHERE v IS NULL OR s = '') AS blank,
           count(*) FILTER (WHERE regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?')) AS parsed,
           count(*) FILTER (WHERE regexp_full_match(s, '[+-]?[0-9]+\.[0-9]{3,}')) AS subcent
    FROM t GROUP BY table_name, column_name
)
SELECT table_name, column_name, rows, blank, parsed, rows - blank - parsed AS rejected, subcent FROM a

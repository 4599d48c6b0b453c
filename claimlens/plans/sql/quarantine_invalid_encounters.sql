WITH e AS (
    SELECT e.Id,
           TS(e.START) IS NULL AS bad_start,
           (NOT (e.TOTAL_CLAIM_COST IS NULL OR regexp_replace(e.TOTAL_CLAIM_COST, '^\s+|\s+$', '', 'g') = '')
                AND MONEY(e.TOTAL_CLAIM_COST) IS NULL
                AND NOT regexp_full_match(regexp_replace(e.TOTAL_CLAIM_COST, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'))
           OR (NOT (e.PAYER_COVERAGE IS NULL OR regexp_replace(e.PAYER_COVERAGE, '^\s+|\s+$', '', 'g') = '')
                AND NOT regexp_full_match(regexp_replace(e.PAYER_COVERAGE, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'))
               AS bad_money,
           e.PATIENT IS NULL OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.Id = e.PATIENT) AS unknown_patient,
           e.PAYER IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payers y WHERE y.Id = e.PAYER) AS unknown_payer,
           coalesce(e.ENCOUNTERCLASS NOT IN ('ambulatory', 'wellness', 'outpatient', 'emergency', 'inpatient',
                                             'urgentcare', 'home', 'virtual', 'hospice', 'snf'), true) AS bad_class
    FROM encounters e
)
SELECT Id AS encounter_id, 'bad_start' AS reason FROM e WHERE bad_start
UNION ALL SELECT Id, 'bad_money' FROM e WHERE bad_money
UNION ALL SELECT Id, 'unknown_patient' FROM e WHERE unknown_patient
UNION ALL SELECT Id, 'unknown_payer' FROM e WHERE unknown_payer
UNION ALL SELECT Id, 'bad_class' FROM e WHERE bad_class

SELECT DISTINCT ON (Id) Id AS encounter_id,
       CASE WHEN regexp_replace(PATIENT, '^\s+|\s+$', '', 'g') <> '' THEN PATIENT END AS patient_id,
       CASE WHEN regexp_replace(PAYER, '^\s+|\s+$', '', 'g') <> '' THEN PAYER END AS payer_id,
       CASE WHEN regexp_replace(ENCOUNTERCLASS, '^\s+|\s+$', '', 'g') <> '' THEN ENCOUNTERCLASS END AS encounter_class,
       TS(START) AS start_ts, TS(STOP) AS stop_ts,
       MONEY(TOTAL_CLAIM_COST) AS total_cost, MONEY(PAYER_COVERAGE) AS payer_coverage
FROM encounters WHERE Id IS NOT NULL AND regexp_replace(Id, '^\s+|\s+$', '', 'g') <> ''

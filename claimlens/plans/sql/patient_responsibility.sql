SELECT Id AS encounter_id, MONEY(TOTAL_CLAIM_COST) AS total_cost, MONEY(PAYER_COVERAGE) AS payer_coverage,
       CAST(MONEY(TOTAL_CLAIM_COST) - MONEY(PAYER_COVERAGE) AS DECIMAL(18,2)) AS patient_resp
FROM encounters

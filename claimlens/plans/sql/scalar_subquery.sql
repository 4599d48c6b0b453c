SELECT Id AS encounter_id, (SELECT max(START) FROM encounters) AS latest_start,
       CAST((SELECT sum(MONEY(TOTAL_CLAIM_COST)) FROM encounters) AS DECIMAL(28,2)) AS all_encounter_cost
FROM encounters

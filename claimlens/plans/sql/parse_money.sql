SELECT Id AS encounter_id, TOTAL_CLAIM_COST AS raw, MONEY(TOTAL_CLAIM_COST) AS total_cost FROM encounters

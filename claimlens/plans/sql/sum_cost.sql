SELECT ENCOUNTERCLASS AS encounter_class, CAST(sum(MONEY(TOTAL_CLAIM_COST)) AS DECIMAL(28,2)) AS total_cost
FROM encounters GROUP BY 1

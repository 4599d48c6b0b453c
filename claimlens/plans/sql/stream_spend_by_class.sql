SELECT ENCOUNTERCLASS AS encounter_class, count(*) AS encounters,
       CAST(sum(MONEY(TOTAL_CLAIM_COST)) AS DECIMAL(28,2)) AS total_cost,
       CAST(sum(MONEY(PAYER_COVERAGE)) AS DECIMAL(28,2)) AS payer_covered
FROM encounters GROUP BY ENCOUNTERCLASS

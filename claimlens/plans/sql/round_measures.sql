WITH g AS (SELECT ENCOUNTERCLASS AS encounter_class, sum(MONEY(TOTAL_CLAIM_COST)) AS s FROM encounters GROUP BY 1)
SELECT encounter_class, CAST(round(s, 0) AS DOUBLE) AS cost_0, CAST(round(s, 1) AS DOUBLE) AS cost_1,
       CAST(round(s, 2) AS DOUBLE) AS cost_2
FROM g

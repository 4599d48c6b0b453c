WITH g AS (SELECT ENCOUNTERCLASS AS encounter_class, count(*) AS rows, count(MONEY(TOTAL_CLAIM_COST)) AS valued,
                  sum(MONEY(TOTAL_CLAIM_COST)) AS s FROM encounters GROUP BY 1)
SELECT encounter_class, rows, valued, HALF_UP(s, valued, 1, 2) AS avg_cost FROM g

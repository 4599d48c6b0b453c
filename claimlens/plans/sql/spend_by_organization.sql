WITH enc AS (SELECT DISTINCT * FROM encounters),
g AS (SELECT ORGANIZATION AS organization_id, count(*) AS encounters, count(DISTINCT PATIENT) AS patients,
             CAST(coalesce(sum(MONEY(TOTAL_CLAIM_COST)), 0) AS DECIMAL(28,2)) AS total_cost,
             count(MONEY(TOTAL_CLAIM_COST)) AS valued
      FROM enc GROUP BY ORGANIZATION)
SELECT organization_id, encounters, patients, total_cost,
       CAST(CASE WHEN valued > 0 THEN
           (CASE WHEN total_cost < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(total_cost * 100 AS HUGEINT)) + valued) // (2 * valued)) / 100.0 END AS DECIMAL(18,2))
           AS avg_cost
FROM g

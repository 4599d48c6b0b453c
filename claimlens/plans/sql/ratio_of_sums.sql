WITH g AS (SELECT PAYER AS payer_id, CAST(sum(MONEY(TOTAL_CLAIM_COST)) AS DECIMAL(28,2)) AS total_cost,
                  CAST(sum(MONEY(PAYER_COVERAGE)) AS DECIMAL(28,2)) AS payer_covered FROM encounters GROUP BY PAYER)
SELECT *, HALF_UP(payer_covered, total_cost, 100, 1) AS pct_covered FROM g

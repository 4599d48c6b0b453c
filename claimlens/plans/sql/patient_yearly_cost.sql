SELECT PATIENT AS patient_id, substr(START, 1, 4) AS year, count(*) AS encounters,
       CAST(coalesce(sum(MONEY(TOTAL_CLAIM_COST)), 0) AS DECIMAL(28,2)) AS total_cost
FROM encounters GROUP BY PATIENT, substr(START, 1, 4)

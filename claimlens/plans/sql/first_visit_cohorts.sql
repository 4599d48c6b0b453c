WITH enc AS (SELECT DISTINCT * FROM encounters),
y AS (SELECT PATIENT, substr(START, 1, 4) AS year, MONEY(TOTAL_CLAIM_COST) AS cost FROM enc),
c AS (SELECT PATIENT, min(year) AS cohort_year FROM y GROUP BY PATIENT)
SELECT c.cohort_year, y.year AS service_year, count(DISTINCT y.PATIENT) AS active_patients,
       count(*) AS encounters, CAST(coalesce(sum(y.cost), 0) AS DECIMAL(28,2)) AS total_cost
FROM y JOIN c ON c.PATIENT IS NOT DISTINCT FROM y.PATIENT
GROUP BY c.cohort_year, y.year

WITH enc AS (SELECT DISTINCT * FROM encounters),
py AS (SELECT PATIENT AS patient_id, substr(START, 1, 4) AS year, count(*) AS encounters,
              CAST(coalesce(sum(MONEY(TOTAL_CLAIM_COST)), 0) AS DECIMAL(28,2)) AS total_cost
       FROM enc GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_cost DESC, patient_id ASC NULLS FIRST) AS year_rank
      FROM py)
SELECT year, CAST(year_rank AS INTEGER) AS year_rank, patient_id, encounters, total_cost FROM r WHERE year_rank <= 10

WITH enc AS (SELECT DISTINCT * FROM encounters),
py AS (SELECT PATIENT AS patient_id, substr(START, 1, 4) AS year,
              coalesce(sum(MONEY(TOTAL_CLAIM_COST)), 0) AS cost FROM enc GROUP BY 1, 2),
n AS (SELECT year, greatest(1, CAST(round_even(count(*) * 0.1::DOUBLE, 0) AS BIGINT)) AS k FROM py GROUP BY year),
r AS (SELECT py.*, row_number() OVER (PARTITION BY py.year ORDER BY cost DESC, patient_id ASC NULLS FIRST) AS rn
      FROM py),
top AS (SELECT r.year, r.patient_id, n.k FROM r JOIN n ON n.year = r.year WHERE r.rn <= n.k)
SELECT t.year, CAST(any_value(t.k) AS BIGINT) AS top_patients, count(t2.patient_id) AS persisting,
       HALF_UP(count(t2.patient_id), any_value(t.k), 100, 1) AS pct_persisting
FROM top t
JOIN (SELECT DISTINCT year FROM py) ny ON CAST(ny.year AS INTEGER) = CAST(t.year AS INTEGER) + 1
LEFT JOIN top t2 ON t2.year = ny.year AND t2.patient_id IS NOT DISTINCT FROM t.patient_id
GROUP BY t.year

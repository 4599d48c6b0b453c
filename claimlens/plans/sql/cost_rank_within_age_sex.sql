WITH pc AS {{patient_cost}},
b AS (SELECT CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
                  WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band, gender, patient_id, total_cost FROM pc),
r AS (SELECT *, rank() OVER (PARTITION BY age_band, gender ORDER BY total_cost DESC) AS rank_in_cell,
             sum(total_cost) OVER (PARTITION BY age_band, gender) AS cell_total FROM b)
SELECT age_band, gender, patient_id, total_cost, CAST(rank_in_cell AS INTEGER) AS rank_in_cell,
       HALF_UP(total_cost, cell_total, 100, 2) AS pct_of_cell
FROM r

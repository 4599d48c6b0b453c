WITH pc AS {{patient_cost}},
banded AS (
    SELECT CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
                WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
           gender, total_cost
    FROM pc
),
g AS (SELECT age_band, gender, count(*) AS patients, sum(total_cost) AS cost FROM banded GROUP BY age_band, gender)
SELECT age_band, gender, CAST(patients AS BIGINT) AS patients,
       CAST(round(cost, 0) AS DOUBLE) AS total_cost,
       HALF_UP(cost, patients, 1, 0) AS avg_cost_per_patient
FROM g
ORDER BY age_band ASC NULLS FIRST, gender ASC NULLS FIRST

WITH pc AS {{patient_cost}}
SELECT patient_id, gender, age, encounters,
       CAST(round(total_cost, 0) AS DOUBLE) AS total_cost,
       HALF_UP(total_cost, (SELECT sum(total_cost) FROM pc), 100, 2) AS pct_of_total_cost
FROM pc
ORDER BY total_cost DESC NULLS LAST, patient_id ASC NULLS FIRST

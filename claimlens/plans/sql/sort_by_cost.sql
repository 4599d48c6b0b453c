SELECT patient_id, CAST(round(total_cost, 0) AS DOUBLE) AS total_cost FROM {{patient_cost}} pc
ORDER BY total_cost DESC NULLS LAST, patient_id ASC NULLS FIRST

SELECT patient_id, encounters, total_cost FROM {{patient_cost}} pc

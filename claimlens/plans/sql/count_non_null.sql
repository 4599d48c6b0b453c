SELECT p.Id AS patient_id, count(e.Id) AS encounters
FROM patients p LEFT JOIN encounters e ON e.PATIENT = p.Id GROUP BY p.Id

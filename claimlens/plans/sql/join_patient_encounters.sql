SELECT p.Id AS patient_id, e.Id AS encounter_id FROM patients p LEFT JOIN encounters e ON e.PATIENT = p.Id

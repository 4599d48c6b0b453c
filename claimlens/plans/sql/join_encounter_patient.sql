SELECT e.Id AS encounter_id, e.PATIENT AS patient_id, p.GENDER AS gender, p.BIRTHDATE AS birthdate
FROM encounters e LEFT JOIN patients p ON e.PATIENT = p.Id

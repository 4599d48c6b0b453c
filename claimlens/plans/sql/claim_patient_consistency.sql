WITH tx AS (SELECT DISTINCT * FROM claims_transactions), enc AS (SELECT DISTINCT * FROM encounters)
SELECT tx.ID AS transaction_id, tx.APPOINTMENTID AS encounter_id, tx.PATIENTID AS claim_patient,
       enc.PATIENT AS encounter_patient
FROM tx JOIN enc ON enc.Id = tx.APPOINTMENTID
WHERE tx.PATIENTID IS DISTINCT FROM enc.PATIENT

SELECT ID AS transaction_id, CHARGEID AS charge_id, PATIENTID AS patient_id,
       PROCEDURECODE AS procedure_code, NOTES AS notes, MONEY(AMOUNT) AS amount
FROM claims_transactions
WHERE TYPE = 'CHARGE' AND PROCEDURECODE IS NOT NULL AND PROCEDURECODE <> ''

SELECT CASE WHEN regexp_replace(ID, '^\s+|\s+$', '', 'g') <> '' THEN ID END AS transaction_id,
       CHARGEID AS charge_id,
       CASE WHEN regexp_replace(PATIENTID, '^\s+|\s+$', '', 'g') <> '' THEN PATIENTID END AS patient_id,
       CASE WHEN regexp_replace(APPOINTMENTID, '^\s+|\s+$', '', 'g') <> '' THEN APPOINTMENTID END AS encounter_id,
       CASE WHEN regexp_replace(TYPE, '^\s+|\s+$', '', 'g') <> '' THEN TYPE END AS type,
       CASE WHEN regexp_replace(PROCEDURECODE, '^\s+|\s+$', '', 'g') <> '' THEN PROCEDURECODE END AS procedure_code,
       TS(FROMDATE) AS from_ts, TS(TODATE) AS to_ts, MONEY(AMOUNT) AS amount, MONEY(PAYMENTS) AS payments
FROM claims_transactions

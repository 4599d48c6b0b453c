WITH links AS (
    SELECT 'encounters.PATIENT->patients.Id' AS link, c.PATIENT AS id,
           EXISTS (SELECT 1 FROM patients p WHERE p.Id = c.PATIENT) AS found FROM encounters c
    UNION ALL SELECT 'encounters.PAYER->payers.Id', c.PAYER,
           EXISTS (SELECT 1 FROM payers p WHERE p.Id = c.PAYER) FROM encounters c
    UNION ALL SELECT 'conditions.ENCOUNTER->encounters.Id', c.ENCOUNTER,
           EXISTS (SELECT 1 FROM encounters p WHERE p.Id = c.ENCOUNTER) FROM conditions c
    UNION ALL SELECT 'conditions.PATIENT->patients.Id', c.PATIENT,
           EXISTS (SELECT 1 FROM patients p WHERE p.Id = c.PATIENT) FROM conditions c
    UNION ALL SELECT 'claims_transactions.APPOINTMENTID->encounters.Id', c.APPOINTMENTID,
           EXISTS (SELECT 1 FROM encounters p WHERE p.Id = c.APPOINTMENTID) FROM claims_transactions c
    UNION ALL SELECT 'claims_transactions.PATIENTID->patients.Id', c.PATIENTID,
           EXISTS (SELECT 1 FROM patients p WHERE p.Id = c.PATIENTID) FROM claims_transactions c
),
a AS (
    SELECT link, count(*) AS child_rows,
           count(*) FILTER (WHERE id IS NULL OR regexp_replace(id, '^\s+|\s+$', '', 'g') = '') AS null_rows,
           count(*) FILTER (WHERE NOT (id IS NULL OR regexp_replace(id, '^\s+|\s+$', '', 'g') = '') AND NOT found)
               AS orphan_rows
    FROM links GROUP BY link
)
SELECT link, child_rows, null_rows, orphan_rows, child_rows - null_rows - orphan_rows AS matched_rows FROM a

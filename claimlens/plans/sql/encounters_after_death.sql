WITH enc AS (SELECT DISTINCT * FROM encounters),
j AS (
    SELECT e.Id AS encounter_id, e.PATIENT AS patient_id, TS(e.START) AS start_ts, DATEVAL(p.DEATHDATE) AS death_date
    FROM enc e JOIN patients p ON e.PATIENT = p.Id
)
SELECT encounter_id, patient_id, start_ts, death_date,
       CAST(CAST(start_ts AS DATE) - death_date AS INTEGER) AS days_after
FROM j
WHERE start_ts IS NOT NULL AND death_date IS NOT NULL AND CAST(start_ts AS DATE) > death_date

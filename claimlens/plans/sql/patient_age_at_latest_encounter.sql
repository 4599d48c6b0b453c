WITH a AS (
    SELECT Id AS patient_id,
           CAST(((SELECT max(epoch_ms(TS(START)) // 1000) FROM encounters)
                 - (DATEVAL(BIRTHDATE) - DATE '1970-01-01') * 86400) // 31557600 AS INTEGER) AS age_elapsed,
           CAST(CASE WHEN regexp_full_match(substr(BIRTHDATE, 1, 4), '[0-9]{4}')
                      AND regexp_full_match(substr((SELECT max(START) FROM encounters), 1, 4), '[0-9]{4}')
                THEN CAST(substr((SELECT max(START) FROM encounters), 1, 4) AS INTEGER)
                     - CAST(substr(BIRTHDATE, 1, 4) AS INTEGER) END AS INTEGER) AS age_calendar
    FROM patients
)
SELECT patient_id, age_elapsed, age_calendar,
       CASE WHEN age_elapsed IS NOT NULL AND age_calendar IS NOT NULL THEN age_elapsed <> age_calendar END
           AS rules_differ
FROM a

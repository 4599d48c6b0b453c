SELECT PATIENT AS patient_id, count(DISTINCT CODE) AS distinct_codes, count(*) AS records,
       min(DATEVAL(START)) AS first_onset,
       count(*) FILTER (WHERE STOP IS NULL OR regexp_replace(STOP, '^\s+|\s+$', '', 'g') = '') AS open_conditions
FROM conditions GROUP BY PATIENT

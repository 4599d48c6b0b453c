WITH enc AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT PATIENT, Id, PAYER, TS(START) AS ts FROM enc WHERE TS(START) IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY PATIENT ORDER BY ts, Id) AS rn,
             lag(PAYER) OVER (PARTITION BY PATIENT ORDER BY ts, Id) AS prev,
             count(*) OVER (PARTITION BY PATIENT) AS n FROM v)
SELECT PATIENT AS patient_id, count(*) AS encounters, count(DISTINCT PAYER) AS distinct_payers,
       count(*) FILTER (WHERE rn > 1 AND PAYER IS DISTINCT FROM prev) AS switches,
       max(PAYER) FILTER (WHERE rn = n) AS last_payer
FROM s GROUP BY PATIENT

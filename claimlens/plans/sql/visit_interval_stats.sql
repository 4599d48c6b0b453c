WITH enc AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT PATIENT, Id, TS(START) AS ts FROM enc WHERE TS(START) IS NOT NULL),
g AS (SELECT PATIENT, ts, (epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY PATIENT ORDER BY ts, Id))) / 86400000.0
             AS gap FROM v)
SELECT PATIENT AS patient_id, count(*) AS visits, min(ts) AS first_visit, max(ts) AS last_visit,
       CASE WHEN count(*) > 1 THEN (epoch_ms(max(ts)) - epoch_ms(min(ts))) / 86400000.0 / (count(*) - 1) END
           AS mean_gap_days,
       CASE WHEN count(*) > 1 THEN max(gap) END AS max_gap_days
FROM g GROUP BY PATIENT

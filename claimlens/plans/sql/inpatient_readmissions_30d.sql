WITH enc AS (SELECT DISTINCT * FROM encounters),
s AS (SELECT Id, PATIENT, TS(START) AS start_ts, TS(STOP) AS stop_ts FROM enc
      WHERE ENCOUNTERCLASS = 'inpatient' AND TS(START) IS NOT NULL AND TS(STOP) IS NOT NULL),
n AS (SELECT a.Id, min(b.start_ts) AS next_start FROM s a
      LEFT JOIN s b ON b.PATIENT = a.PATIENT AND b.Id <> a.Id AND b.start_ts > a.stop_ts
      GROUP BY a.Id)
SELECT s.Id AS encounter_id, s.PATIENT AS patient_id, s.stop_ts, n.next_start,
       (n.next_start IS NOT NULL AND epoch_ms(n.next_start) - epoch_ms(s.stop_ts) <= 2592000000) AS readmitted,
       CAST(trunc((epoch_ms(n.next_start) - epoch_ms(s.stop_ts)) / 86400000.0) AS INTEGER) AS days_to_readmit
FROM s JOIN n ON n.Id = s.Id

WITH enc AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT Id, PATIENT, PAYER, TS(START) AS ts, coalesce(MONEY(TOTAL_CLAIM_COST), 0) AS cost
      FROM enc WHERE TS(START) IS NOT NULL),
s AS (SELECT *, lag(PAYER) OVER w AS prev, row_number() OVER w AS rn FROM v WINDOW w AS (PARTITION BY PATIENT ORDER BY ts, Id)),
sw AS (SELECT * FROM s WHERE rn > 1 AND PAYER IS DISTINCT FROM prev)
SELECT sw.PATIENT AS patient_id, sw.Id AS encounter_id, sw.ts AS switch_ts, sw.prev AS from_payer, sw.PAYER AS to_payer,
       CAST((SELECT coalesce(sum(x.cost), 0) FROM v x
             WHERE x.PATIENT = sw.PATIENT AND x.ts >= sw.ts - INTERVAL 365 DAY
               AND (x.ts < sw.ts OR (x.ts = sw.ts AND x.Id < sw.Id))) AS DECIMAL(28,2)) AS cost_before,
       CAST((SELECT coalesce(sum(x.cost), 0) FROM v x
             WHERE x.PATIENT = sw.PATIENT AND x.ts < sw.ts + INTERVAL 365 DAY
               AND (x.ts > sw.ts OR (x.ts = sw.ts AND x.Id >= sw.Id))) AS DECIMAL(28,2)) AS cost_after
FROM sw

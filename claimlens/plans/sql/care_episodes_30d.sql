WITH enc AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT PATIENT, Id, TS(START) AS ts, MONEY(TOTAL_CLAIM_COST) AS cost FROM enc WHERE TS(START) IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_ms(ts) - epoch_ms(lag(ts) OVER w) > 2592000000
                THEN 1 ELSE 0 END AS opens
      FROM v WINDOW w AS (PARTITION BY PATIENT ORDER BY ts, Id)),
e AS (SELECT *, sum(opens) OVER (PARTITION BY PATIENT ORDER BY ts, Id ROWS UNBOUNDED PRECEDING) AS episode_no FROM f)
SELECT PATIENT AS patient_id, CAST(episode_no AS INTEGER) AS episode_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS encounters, CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS total_cost
FROM e GROUP BY PATIENT, episode_no

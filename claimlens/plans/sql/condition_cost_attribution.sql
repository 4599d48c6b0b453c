WITH codes AS (SELECT DISTINCT ENCOUNTER AS eid, CODE FROM conditions WHERE CODE IS NOT NULL),
enc AS (SELECT DISTINCT Id AS eid, PATIENT, CAST(MONEY(TOTAL_CLAIM_COST) * 100 AS BIGINT) AS cents FROM encounters),
j AS (
    SELECT c.CODE, e.eid, e.PATIENT, e.cents,
           count(*) OVER (PARTITION BY e.eid) AS k,
           row_number() OVER (PARTITION BY e.eid ORDER BY c.CODE) AS i
    FROM codes c JOIN enc e ON e.eid = c.eid WHERE e.cents IS NOT NULL
)
SELECT CODE AS snomed_code, count(*) AS encounters, count(DISTINCT PATIENT) AS patients,
       CAST(sum(cents // k + CASE WHEN i <= abs(cents - (cents // k) * k) THEN sign(cents - (cents // k) * k) ELSE 0 END)
            / 100.0 AS DECIMAL(28,2))
           AS attributed_cost
FROM j GROUP BY CODE

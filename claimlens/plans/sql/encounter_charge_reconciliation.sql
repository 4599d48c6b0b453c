WITH enc AS (SELECT DISTINCT Id, TOTAL_CLAIM_COST FROM encounters),
tx AS (SELECT DISTINCT * FROM claims_transactions),
lines AS (
    SELECT APPOINTMENTID, count(*) AS n, sum(MONEY(AMOUNT)) AS s
    FROM tx WHERE upper(trim(TYPE)) = 'CHARGE' GROUP BY APPOINTMENTID
)
SELECT e.Id AS encounter_id, MONEY(e.TOTAL_CLAIM_COST) AS billed,
       CAST(coalesce(l.n, 0) AS BIGINT) AS charge_lines,
       CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS line_charges,
       CAST(MONEY(e.TOTAL_CLAIM_COST) - coalesce(l.s, 0) AS DECIMAL(28,2)) AS difference
FROM enc e LEFT JOIN lines l ON l.APPOINTMENTID = e.Id

WITH tx AS (SELECT DISTINCT * FROM claims_transactions),
t AS (SELECT *, upper(trim(TYPE)) AS ty FROM tx),
codes AS (SELECT CHARGEID, max(nullif(PROCEDURECODE, '')) AS code FROM t WHERE ty = 'CHARGE' GROUP BY CHARGEID),
j AS (SELECT t.*, codes.code FROM t LEFT JOIN codes ON codes.CHARGEID IS NOT DISTINCT FROM t.CHARGEID),
g AS (
    SELECT code AS procedure_code, count(*) FILTER (WHERE ty = 'CHARGE') AS charge_lines,
           CAST(coalesce(sum(MONEY(AMOUNT)) FILTER (WHERE ty = 'CHARGE'), 0) AS DECIMAL(28,2)) AS charged,
           CAST(coalesce(sum(MONEY(PAYMENTS)) FILTER (WHERE ty = 'PAYMENT'), 0) AS DECIMAL(28,2)) AS paid
    FROM j GROUP BY code
)
SELECT procedure_code, CAST(charge_lines AS BIGINT) AS charge_lines, charged, paid,
       HALF_UP(paid, charged, 100, 1) AS pct_paid
FROM g

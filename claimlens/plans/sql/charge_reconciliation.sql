WITH t AS (
    SELECT count(*) FILTER (WHERE TYPE = 'CHARGE') AS charge_lines,
           CAST(sum(MONEY(AMOUNT)) FILTER (WHERE TYPE = 'CHARGE') AS DECIMAL(28,2)) AS total_charged,
           CAST(sum(MONEY(PAYMENTS)) AS DECIMAL(28,2)) AS total_paid
    FROM claims_transactions
)
SELECT CAST(charge_lines AS BIGINT) AS charge_lines, total_charged, total_paid,
       HALF_EVEN(total_paid, total_charged, 100) AS pct_paid
FROM t

WITH tx AS (SELECT DISTINCT ON (ID) * FROM claims_transactions),
c AS (SELECT CAST(TS(FROMDATE) AS DATE) AS service_date, MONEY(AMOUNT) AS amount FROM tx WHERE TYPE = 'CHARGE')
SELECT service_date, count(*) AS charge_lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_charged
FROM c WHERE service_date IS NOT NULL GROUP BY service_date

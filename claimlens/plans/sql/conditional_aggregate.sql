SELECT count(*) FILTER (WHERE TYPE = 'CHARGE') AS charge_lines,
       CAST(sum(CASE WHEN TYPE = 'CHARGE' THEN MONEY(AMOUNT) ELSE 0 END) AS DECIMAL(28,2)) AS charged,
       CAST(sum(CASE WHEN TYPE = 'PAYMENT' THEN MONEY(PAYMENTS) ELSE 0 END) AS DECIMAL(28,2)) AS paid
FROM claims_transactions

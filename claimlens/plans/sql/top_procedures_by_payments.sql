SELECT PROCEDURECODE AS procedure_code, count(*) AS payment_lines,
       CAST(sum(MONEY(PAYMENTS)) AS DECIMAL(28,2)) AS total_paid
FROM claims_transactions
WHERE TYPE = 'PAYMENT' AND PROCEDURECODE IS NOT NULL AND PROCEDURECODE <> ''
GROUP BY PROCEDURECODE
ORDER BY total_paid DESC NULLS LAST, procedure_code ASC NULLS FIRST
LIMIT 20

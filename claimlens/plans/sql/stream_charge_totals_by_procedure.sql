WITH tx AS (SELECT DISTINCT ON (ID) * FROM claims_transactions)
SELECT PROCEDURECODE AS procedure_code, count(*) AS claim_lines, CAST(sum(MONEY(AMOUNT)) AS DECIMAL(28,2)) AS total_charged
FROM tx WHERE TYPE = 'CHARGE' AND PROCEDURECODE IS NOT NULL AND PROCEDURECODE <> ''
GROUP BY PROCEDURECODE

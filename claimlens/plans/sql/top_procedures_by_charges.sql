SELECT PROCEDURECODE AS procedure_code, max(NOTES) AS description,
       CAST(count(*) AS BIGINT) AS claim_lines,
       CAST(round(sum(MONEY(AMOUNT)), 0) AS DOUBLE) AS total_charged
FROM claims_transactions
WHERE TYPE = 'CHARGE' AND PROCEDURECODE <> ''
GROUP BY PROCEDURECODE
ORDER BY total_charged DESC NULLS LAST, procedure_code ASC NULLS FIRST
LIMIT 20

SELECT PROCEDURECODE AS procedure_code, count(*) AS lines FROM claims_transactions
WHERE TYPE = 'CHARGE' AND PROCEDURECODE <> ''
GROUP BY 1 ORDER BY lines DESC, procedure_code ASC NULLS FIRST LIMIT 20

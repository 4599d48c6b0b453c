SELECT e.ENCOUNTERCLASS AS encounter_class, c.PROCEDURECODE AS procedure_code, count(*) AS claim_lines,
       CAST(sum(MONEY(c.AMOUNT)) AS DECIMAL(28,2)) AS total_charged
FROM claims_transactions c
LEFT JOIN encounters e ON e.Id = c.APPOINTMENTID
WHERE c.TYPE = 'CHARGE' AND c.PROCEDURECODE IS NOT NULL AND c.PROCEDURECODE <> ''
GROUP BY e.ENCOUNTERCLASS, c.PROCEDURECODE
